"""Classification jobs: class support and codes, the stratified split, class weights,
the five notice classifiers, and the confusion-matrix reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_type
from embargo_spark.operators import classify, drift, evaluation, missing_types
from embargo_spark.operators.cleaning import model_view, normalize_categories, report_view
from embargo_spark.plans.cleaning import MODEL_VIEW_SQL
from embargo_spark.plans.sql import REPORT_VIEW_CTE, canonical_type_sql, valid_month_sql
from embargo_spark.session import read_table, stored, work_path
from embargo_spark.sources.results import read_result, write_result

REPORT_COLUMNS = ["modelo", "clase", "precision", "recall", "f1", "soporte"]

# Classifier presets: report name, target, feature columns (coded or numeric),
# whether rare classes are dropped first, and whether clients are re-weighted.
# Forest sizing per preset: split candidates and the memory one aggregation
# pass may use per task.  Node statistics grow with features x candidates x
# classes, over 1 MB a node for targets with hundreds of classes (city, sender);
# those get more memory, as every pass reads all training rows again.
FOREST_SIZING = {
    "type": (128, 32), "status": (128, 32), "client": (128, 32),
    "city": (128, 128), "sender": (128, 128),
}
MODELS = {
    "type": ("Tipo Embargo", "tipo_embargo", ["entidad_remitente", "mes_num", "montoaembargar", "estado_embargo", "es_cliente"], True, False),
    "status": ("Estado Embargo", "estado_embargo", ["entidad_remitente", "mes_num", "montoaembargar", "tipo_embargo", "es_cliente"], True, False),
    "client": ("Cliente", "es_cliente", ["entidad_remitente", "mes_num", "montoaembargar", "tipo_embargo", "estado_embargo"], False, True),
    "city": ("Ciudad", "ciudad", ["entidad_remitente", "mes_num", "montoaembargar", "estado_embargo", "es_cliente", "tipo_embargo"], False, False),
    "sender": ("Entidad Remitente", "entidad_remitente", ["mes_num", "montoaembargar", "estado_embargo", "es_cliente", "tipo_embargo"], False, False),
}


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model view of the stored notices."""
    return model_view(read_table(spark, data_dir, "notices"))


def keep_supported_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and status classes with their row counts and whether each is kept for training."""
    return classify.class_support(view(spark, data_dir), ["tipo_embargo", "estado_embargo"], 100)


KEEP_SUPPORTED_CLASSES_SQL = (
    f"WITH mv AS ({MODEL_VIEW_SQL}), l AS (SELECT 'tipo_embargo' AS target, tipo_embargo AS clase FROM mv "
    "UNION ALL SELECT 'estado_embargo', estado_embargo FROM mv), c AS (SELECT target, clase, count(*) AS n FROM l GROUP BY 1, 2) "
    "SELECT target, clase, n, n >= 100 AND count(*) FILTER (WHERE n >= 100) OVER (PARTITION BY target) >= 2 AS kept FROM c"
)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of city, sender, type and status values in sorted order."""
    return classify.label_encode(view(spark, data_dir))


LABEL_ENCODE_SQL = (
    f"WITH mv AS ({MODEL_VIEW_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM mv" for c in classify.CODED_COLUMNS)
    + ') SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM l'
)


#: What tells notices apart when they are dealt into training and test rows.
DEALT_BY = ["id", "identificacion", "montoaembargar", "fecha_banco", "entidad_remitente"]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept type class: rows, test rows and training rows of the 80/20 split."""
    rows = stored(classify.keep_supported_classes(view(spark, data_dir).select("tipo_embargo", *DEALT_BY), "tipo_embargo"), "typed_rows")
    split = classify.stratified_split(rows, "tipo_embargo")
    return split.groupBy(F.col("tipo_embargo").alias("clase")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("n_test"), F.count_if(~F.col("is_test")).alias("n_train")
    )


def balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of client rows: non-clients over clients among the training rows."""
    rows = stored(view(spark, data_dir).select("es_cliente", *DEALT_BY), "client_rows")
    split = classify.stratified_split(rows, "es_cliente")
    return classify.balance_weights(split.filter(~F.col("is_test")))


def train_preset(
    spark: SparkSession, data_dir: str, preset: str, num_trees: int = 50, mv: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Train one classifier preset; returns (sparse pairs, report, classes) or None when skipped.

    ``mv`` may pass a model view already computed for several presets.
    """
    name, target, features, keep_rare_filter, weighted = MODELS[preset]
    if mv is None:
        mv = stored(view(spark, data_dir), "model_view")
    # Code tables are small but read many times, so they are stored instead of counted from all notices again.
    codes = stored(classify.label_encode(mv), "label_codes")
    data = classify.keep_supported_classes(mv, target) if keep_rare_filter else mv
    if target == "es_cliente":
        classes = spark.createDataFrame(list(enumerate(classify.CLIENT_CLASSES)), "pos int, clase string")
        data = data.withColumn("_label", F.col("es_cliente").cast("int"))
    else:
        classes = classify.label_encode(data.select(target), [target]).select(F.col("code").alias("pos"), F.col("value").alias("clase"))
        classes = stored(classes, "class_codes")
        if classes.count() < 2:
            return None
        data = data.join(classes.select(F.col("clase").alias(target), F.col("pos").alias("_label")), target)
    data = classify.add_codes(data, codes, [c for c in features if c in classify.CODED_COLUMNS])
    numeric = [f"{c}_code" if c in classify.CODED_COLUMNS else c for c in features]
    # The hash of the notice keeps rows with equal features apart, so that the
    # split divides them like any others.
    notice = F.xxhash64("id", "identificacion", "fecha_banco").alias("_notice")
    data = stored(data.select(*[F.col(c).cast("double").alias(c) for c in numeric], "_label", target, notice), "model_rows")
    split = stored(classify.stratified_split(data, target), "model_split")
    weight = None
    if weighted:
        pos_weight = classify.balance_weights(split.filter(~F.col("is_test")), target).select("pos_weight").scalar()
        split = split.withColumn("_weight", F.when(F.col(target) == 1, pos_weight).otherwise(F.lit(1.0)))
        weight = "_weight"
    bins, memory = FOREST_SIZING[preset]
    pairs, report = classify.train_classifier(
        split, "_label", numeric, name, classes, weight=weight, num_trees=num_trees,
        max_bins=bins, max_memory_mb=memory,
    )
    return pairs, report, classes.select(F.lit(name).alias("modelo"), "clase", "pos")


def _report(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    trained = train_preset(spark, data_dir, preset)
    if trained is None:
        return spark.createDataFrame([], "modelo string, clase string, precision double, recall double, f1 double, soporte bigint")
    return trained[1].select(*REPORT_COLUMNS)


def classify_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garnishment-type classifier: per-class precision, recall, F1 and support on held-out rows."""
    return _report(spark, data_dir, "type")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garnishment-status classifier report on held-out rows."""
    return _report(spark, data_dir, "status")


def classify_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-flag classifier (clients re-weighted) report on held-out rows."""
    return _report(spark, data_dir, "client")


def classify_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City classifier report on held-out rows."""
    return _report(spark, data_dir, "city")


def classify_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender classifier report on held-out rows."""
    return _report(spark, data_dir, "sender")


def fitted_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class report of the type, status and client models with each model's matrix as JSON."""
    parts = []
    mv = stored(view(spark, data_dir), "model_view")
    for preset in ("type", "status", "client"):
        trained = train_preset(spark, data_dir, preset, mv=mv)
        if trained is None:
            continue
        pairs, report, classes = trained
        cells = evaluation.dense_cells(pairs, classes)
        parts.append(evaluation.pack_matrix(report, cells).select(*REPORT_COLUMNS, "matriz_confusion", "clases_matriz"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classification_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class report of the type, status and client models with each model's matrix as JSON, stored and read back."""
    path = work_path(spark, "resultados_clasificaciones")
    write_result(fitted_class_reports(spark, data_dir), path)
    return read_result(spark, path, "resultados_clasificaciones")


def rule_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Two rule-based stand-in classifiers scored on the report view, and their classes.

    'Tipo Embargo' predicts JUDICIAL for senders that are courts (JUZGADO);
    'Cliente' predicts a client for one bank.  Their matrices let every
    downstream report be checked exactly without a fitted model.
    """
    rv = report_view(read_table(spark, data_dir, "notices"))
    kind = canonical_type(F.col("tipo_embargo"))
    typed = rv.filter(kind.isNotNull()).select(
        F.lit("Tipo Embargo").alias("modelo"), kind.alias("actual"),
        F.when(F.upper(F.col("entidad_remitente")).contains("JUZGADO"), F.lit("JUDICIAL")).otherwise(F.lit("COACTIVO")).alias("predicted"),
    )
    client = rv.select(
        F.lit("Cliente").alias("modelo"),
        F.when(F.col("es_cliente") == 1, F.lit("CLIENTE")).otherwise(F.lit("NO_CLIENTE")).alias("actual"),
        F.when(F.col("entidad_bancaria") == "COLPATRIA", F.lit("CLIENTE")).otherwise(F.lit("NO_CLIENTE")).alias("predicted"),
    )
    classes = spark.createDataFrame(
        [("Tipo Embargo", "COACTIVO", 0), ("Tipo Embargo", "JUDICIAL", 1), ("Cliente", "NO_CLIENTE", 0), ("Cliente", "CLIENTE", 1)],
        "modelo string, clase string, position int",
    )
    return typed.unionByName(client), classes


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion counts of the two rule-based stand-in classifiers."""
    scored, classes = rule_scored(spark, data_dir)
    return evaluation.confusion_cells(scored, classes)


_SCORED_CTE = (
    f"{REPORT_VIEW_CTE}, sc AS (SELECT 'Tipo Embargo' AS modelo, ct AS actual, "
    "CASE WHEN contains(upper(entidad_remitente), 'JUZGADO') THEN 'JUDICIAL' ELSE 'COACTIVO' END AS predicted "
    f"FROM (SELECT *, {canonical_type_sql('tipo_embargo')} AS ct FROM rv) WHERE ct IS NOT NULL "
    "UNION ALL SELECT 'Cliente', CASE WHEN es_cliente = 1 THEN 'CLIENTE' ELSE 'NO_CLIENTE' END, "
    "CASE WHEN entidad_bancaria = 'COLPATRIA' THEN 'CLIENTE' ELSE 'NO_CLIENTE' END FROM rv), "
    "cls AS (SELECT * FROM (VALUES ('Tipo Embargo', 'COACTIVO', 0), ('Tipo Embargo', 'JUDICIAL', 1), "
    "('Cliente', 'NO_CLIENTE', 0), ('Cliente', 'CLIENTE', 1)) t(modelo, clase, pos)), "
    "cells AS (SELECT a.modelo, a.clase AS actual, p.clase AS predicted, a.pos AS row, p.pos AS col, "
    "(SELECT count(*) FROM sc WHERE sc.modelo = a.modelo AND sc.actual = a.clase AND sc.predicted = p.clase) AS n "
    "FROM cls a JOIN cls p ON a.modelo = p.modelo)"
)
CONFUSION_MATRIX_SQL = f"WITH {_SCORED_CTE} SELECT * FROM cells"


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the stand-in matrices."""
    return evaluation.class_report(confusion_matrix(spark, data_dir)).select(*REPORT_COLUMNS)


_REPORT_CTE = (
    f"{_SCORED_CTE}, cr AS (SELECT a.modelo, a.actual AS clase, "
    "coalesce(sum(n) FILTER (WHERE row = col) / nullif((SELECT sum(n) FROM cells b WHERE b.modelo = a.modelo AND b.predicted = a.actual), 0), 0) AS precision, "
    "coalesce(sum(n) FILTER (WHERE row = col) / nullif(sum(n), 0), 0) AS recall, sum(n) AS soporte "
    "FROM cells a GROUP BY a.modelo, a.actual), "
    "crf AS (SELECT modelo, clase, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, "
    "CAST(soporte AS BIGINT) AS soporte FROM cr)"
)
CLASS_REPORT_SQL = f"WITH {_REPORT_CTE} SELECT modelo, clase, precision, recall, f1, soporte FROM crf"


def pack_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in class report with each model's whole matrix and class list as JSON."""
    cells = confusion_matrix(spark, data_dir)
    report = evaluation.class_report(cells)
    return evaluation.pack_matrix(report, cells).select(*REPORT_COLUMNS, "matriz_confusion", "clases_matriz")


def unpack_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded matrices of the packed report with presence, shape and total checks."""
    return evaluation.unpack_matrix(pack_matrix(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and grade of each stand-in model."""
    return evaluation.model_accuracy(confusion_matrix(spark, data_dir))


MODEL_ACCURACY_SQL = (
    f"WITH {_SCORED_CTE}, a AS (SELECT modelo, CAST(sum(n) FILTER (WHERE row = col) AS BIGINT) AS correct, "
    "CAST(sum(n) AS BIGINT) AS total FROM cells GROUP BY modelo), b AS (SELECT *, coalesce(correct / nullif(total, 0), 0) AS accuracy FROM a) "
    "SELECT modelo, correct, total, accuracy, CASE WHEN accuracy > 0.9 THEN 'Excelente' WHEN accuracy > 0.75 THEN 'Bueno' "
    "WHEN accuracy > 0.6 THEN 'Moderado' ELSE 'Bajo' END AS grade FROM b"
)


def top_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest off-diagonal cell of each stand-in matrix."""
    return evaluation.top_confusion(confusion_matrix(spark, data_dir))


TOP_CONFUSION_SQL = (
    f"WITH {_SCORED_CTE}, r AS (SELECT *, row_number() OVER (PARTITION BY modelo ORDER BY n DESC, row, col) AS k "
    "FROM cells WHERE row <> col AND n > 0) SELECT modelo, actual, predicted, row, col, n FROM r WHERE k = 1"
)


def mean_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 per model and class over the report stacked with a second, halved copy."""
    report = class_report(spark, data_dir)
    stacked = report.unionByName(report.withColumn("f1", F.col("f1") / 2))
    return evaluation.mean_f1(stacked)


MEAN_F1_SQL = (
    f"WITH {_REPORT_CTE}, s AS (SELECT modelo, clase, f1 FROM crf UNION ALL SELECT modelo, clase, f1 / 2 FROM crf) "
    "SELECT modelo, clase, avg(f1) AS f1_mean, count(*) AS runs FROM s GROUP BY modelo, clase"
)


def filter_report(spark: SparkSession, data_dir: str, models: list[str] | None = None, classes: list[str] | None = None) -> DataFrame:
    """Packed report rows of the selected models and classes."""
    models = ["Tipo Embargo"] if models is None else models
    classes = ["JUDICIAL", "CLIENTE", "SIN_PROCESAR"] if classes is None else classes
    return evaluation.filter_report(pack_matrix(spark, data_dir), models, classes)


def predict_missing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely garnishment type of every notice that lacks a usable one, from a model trained on all others.

    The model is stored and loaded again before it is applied, as a later run would.
    """
    notices = normalize_categories(read_table(spark, data_dir, "notices"))
    model = missing_types.fit(notices)
    if model is None:
        return spark.createDataFrame([], "id string, entidad_remitente string, tipo string, probability double")
    path = work_path(spark, "type_model")
    model.save(path)
    return missing_types.fill(missing_types.TypeModel.load(spark, path), notices)


DRIFT_CATEGORIES = ["entidad_remitente", "estado_embargo", "tipo_embargo", "es_cliente"]


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month of the latest year has moved away from the years the classifiers learned from."""
    return drift.input_drift(report_view(read_table(spark, data_dir, "notices")), DRIFT_CATEGORIES, "montoaembargar")


_DRIFT_VALUES = " UNION ALL ".join(f"SELECT mes, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM v" for c in DRIFT_CATEGORIES)
INPUT_DRIFT_SQL = f"""
WITH {REPORT_VIEW_CTE}, v AS (SELECT * FROM rv WHERE {valid_month_sql('mes')}), latest AS (SELECT max(mes[1:4]) AS year FROM v),
l AS ({_DRIFT_VALUES}),
e AS (SELECT col, value, count(*) / sum(count(*)) OVER (PARTITION BY col) AS share FROM l, latest WHERE mes[1:4] < year GROUP BY col, value),
m AS (SELECT mes, col, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY mes, col) AS share FROM l, latest WHERE mes[1:4] = year GROUP BY mes, col, value),
grid AS (SELECT k.mes, k.col, u.value FROM (SELECT DISTINCT mes, col FROM m) k JOIN (SELECT col, value FROM e UNION SELECT col, value FROM m) u ON u.col = k.col),
early AS (SELECT montoaembargar AS x, sum(count(*)) OVER (ORDER BY montoaembargar) / sum(count(*)) OVER () AS below FROM v, latest WHERE mes[1:4] < year GROUP BY x),
late AS (SELECT mes, montoaembargar AS x, sum(count(*)) OVER (PARTITION BY mes ORDER BY montoaembargar) / sum(count(*)) OVER (PARTITION BY mes) AS below
    FROM v, latest WHERE mes[1:4] = year GROUP BY mes, x),
points AS (SELECT k.mes, u.x FROM (SELECT DISTINCT mes FROM late) k, (SELECT x FROM early UNION SELECT x FROM late) u),
curves AS (SELECT p.mes, coalesce(a.below, 0) AS a, coalesce(b.below, 0) AS b FROM points p ASOF LEFT JOIN early a ON p.x >= a.x ASOF LEFT JOIN late b ON p.mes = b.mes AND p.x >= b.x)
SELECT g.mes, g.col AS "column", CAST(sum(m.n) AS BIGINT) AS notices, sum(abs(coalesce(m.share, 0) - coalesce(e.share, 0))) / 2 AS drift,
    CAST(coalesce(sum(m.n) FILTER (WHERE e.share IS NULL), 0) AS BIGINT) AS unseen
FROM grid g LEFT JOIN m ON m.mes = g.mes AND m.col = g.col AND m.value = g.value LEFT JOIN e ON e.col = g.col AND e.value = g.value
WHERE EXISTS (SELECT 1 FROM e) GROUP BY g.mes, g.col
UNION ALL
SELECT c.mes, 'montoaembargar', (SELECT count(*) FROM v WHERE v.mes = c.mes), max(abs(a - b)), NULL FROM curves c WHERE EXISTS (SELECT 1 FROM early) GROUP BY c.mes
"""
