"""Model evaluation: forecast error metrics, residual scale, confusion matrices and class reports.

Confusion matrices are held long, one row per (model, actual, predicted)
cell, so every statistic is a grouped aggregation; the JSON form of a whole
matrix is built only for the stored class report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mape_grade(mape: Column) -> Column:
    """Excelente below 10, Aceptable below 20, otherwise (undefined included) Mejorable."""
    return (
        F.when(mape < 10, F.lit("Excelente"))
        .when(mape < 20, F.lit("Aceptable"))
        .otherwise(F.lit("Mejorable"))
    )


def error_metrics(backtest: DataFrame, keys: list[str], real: str = "real", pred: str = "pred") -> DataFrame:
    """RMSE, MAE, MAPE, R², Pearson r and mean actual per key, in one aggregation.

    MAPE skips zero actuals (null when none is left); R² is 0 for constant
    actuals; Pearson r is null when either side is constant or n < 2.
    """
    y, p = F.col(real).cast("double"), F.col(pred).cast("double")
    e = y - p
    agg = backtest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(e) / y)).alias("_ape"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.covar_pop(y, p).alias("_cov"),
        F.stddev_pop(y).alias("_sy"),
        F.stddev_pop(p).alias("_sp"),
        F.avg(y).alias("mean_actual"),
    )
    mape = F.col("_ape") * 100.0
    r2 = F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).otherwise(F.lit(0.0))
    r = F.when(
        (F.col("n") >= 2) & (F.col("_sy") > 0) & (F.col("_sp") > 0),
        F.col("_cov") / (F.col("_sy") * F.col("_sp")),
    )
    return agg.select(
        *keys, "n", F.sqrt("_mse").alias("rmse"), "mae", mape.alias("mape"),
        r2.alias("r2"), r.alias("pearson_r"), "mean_actual", mape_grade(mape).alias("grade"),
    )


def residual_scale(backtest: DataFrame, history: DataFrame, keys: list[str], real: str = "real", pred: str = "pred", value: str = "value") -> DataFrame:
    """Scale of the forecast residuals per key, with two fallbacks.

    The population standard deviation of real − pred; if that is 0 or there
    are no rows, the mean absolute error; if that is also 0 or undefined,
    max(1, population standard deviation of ``value`` in ``history``).
    ``method`` says which rule gave the scale.  ``history`` decides which
    keys appear.
    """
    e = F.col(real).cast("double") - F.col(pred).cast("double")
    res = backtest.groupBy(*keys).agg(F.stddev_pop(e).alias("_std"), F.avg(F.abs(e)).alias("_mae"))
    hist = history.groupBy(*keys).agg(F.stddev_pop(F.col(value).cast("double")).alias("_hist"))
    cond = F.lit(True)
    r = res.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_std", "_mae")
    for k in keys:
        cond = cond & hist[k].eqNullSafe(r[f"_r_{k}"])
    joined = hist.join(r, cond, "left")
    std_ok = F.col("_std").isNotNull() & (F.col("_std") != 0)
    mae_ok = F.col("_mae").isNotNull() & (F.col("_mae") != 0)
    fallback = F.greatest(F.lit(1.0), F.coalesce(F.col("_hist"), F.lit(0.0)))
    return joined.select(
        *keys,
        F.when(std_ok, F.col("_std")).when(mae_ok, F.col("_mae")).otherwise(fallback).alias("scale"),
        F.when(std_ok, F.lit("std")).when(mae_ok, F.lit("mae")).otherwise(F.lit("history")).alias("method"),
    )


def dense_cells(pairs: DataFrame, classes: DataFrame, model: str = "modelo") -> DataFrame:
    """Dense confusion counts from sparse (model, actual, predicted, n) counts.

    The grid has classes² cells per model, which is the matrix itself; use it
    only where the whole matrix is reported.
    """
    rows = classes.select(model, F.col("clase").alias("actual"), F.col("pos").alias("row"))
    cols = classes.select(model, F.col("clase").alias("predicted"), F.col("pos").alias("col"))
    grid = rows.join(cols, model)
    return grid.join(pairs.select(model, "actual", "predicted", "n"), [model, "actual", "predicted"], "left").select(
        model, "actual", "predicted", F.col("row").cast("int"), F.col("col").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def confusion_cells(scored: DataFrame, classes: DataFrame, model: str = "modelo") -> DataFrame:
    """Dense confusion counts: every (actual, predicted) pair of a model's classes.

    ``scored`` has (model, actual, predicted); ``classes`` has (model, clase,
    position) with 0-based class positions.  The grid is built per model from
    its class list (a small table, classes² cells per model) and left-joined
    to the observed counts, so absent pairs count 0.
    """
    counts = scored.groupBy(model, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    rows = classes.select(model, F.col("clase").alias("actual"), F.col("position").alias("row"))
    cols = classes.select(model, F.col("clase").alias("predicted"), F.col("position").alias("col"))
    grid = rows.join(cols, model)
    return grid.join(counts, [model, "actual", "predicted"], "left").select(
        model, "actual", "predicted", F.col("row").cast("int"), F.col("col").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def class_report(pairs: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Precision, recall, F1 and support per (model, class); 0/0 gives 0.

    ``pairs`` holds counts per (modelo, actual, predicted), dense or sparse.
    ``classes`` lists (modelo, clase, pos); by default the actual classes of
    ``pairs`` with their ``row`` position.  Only per-class sums are needed,
    so many-class models never build the classes² grid.
    """
    m = "modelo"
    if classes is None:
        classes = pairs.select(m, F.col("actual").alias("clase"), F.col("row").alias("pos")).distinct()
    support = pairs.groupBy(m, F.col("actual").alias("clase")).agg(
        F.sum("n").alias("soporte"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp"),
    )
    predicted = pairs.groupBy(m, F.col("predicted").alias("clase")).agg(F.sum("n").alias("_pred"))
    j = classes.join(support, [m, "clase"], "left").join(predicted, [m, "clase"], "left")
    zero = F.lit(0.0)
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    soporte = F.coalesce(F.col("soporte"), F.lit(0)).cast("long")
    precision = F.coalesce(F.try_divide(tp, F.col("_pred")), zero)
    recall = F.coalesce(F.try_divide(tp, soporte), zero)
    scored = j.select(m, "clase", "pos", precision.alias("precision"), recall.alias("recall"), soporte.alias("soporte"))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero
    )
    return scored.select(m, "clase", "precision", "recall", f1.alias("f1"), "soporte", "pos")


def pack_matrix(report: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach each model's matrix and class list as JSON text to its report rows.

    Row i of the matrix is actual class i, column j predicted class j.  A
    matrix has classes² cells, so it is assembled per model with one grouped
    aggregation and joined back by model.
    """
    m = "modelo"
    per_row = cells.groupBy(m, "row", "actual").agg(
        F.array_sort(F.collect_list(F.struct("col", "n"))).alias("_cells")
    )
    per_model = per_row.groupBy(m).agg(
        F.array_sort(F.collect_list(F.struct("row", "actual", F.col("_cells.n").alias("counts")))).alias("_rows")
    )
    packed = per_model.select(
        m,
        F.to_json(F.col("_rows.counts")).alias("matriz_confusion"),
        F.to_json(F.col("_rows.actual")).alias("clases_matriz"),
    )
    cols = [c for c in report.columns if c != "pos"]
    order = ["pos"] if "pos" in report.columns else []
    return report.join(packed, m, "left").select(*cols, "matriz_confusion", "clases_matriz", *order)


def unpack_matrix(report: DataFrame) -> DataFrame:
    """Per model: decode the JSON matrix and check presence, shape and total."""
    m = "modelo"
    matrix = F.from_json(F.col("matriz_confusion"), "array<array<bigint>>")
    classes = F.from_json(F.col("clases_matriz"), "array<string>")
    decoded = report.select(m, "soporte", matrix.alias("_mat"), classes.alias("_cls"))
    agg = decoded.groupBy(m).agg(
        F.first("_mat", ignorenulls=True).alias("_mat"),
        F.first("_cls", ignorenulls=True).alias("_cls"),
        F.sum("soporte").cast("long").alias("soporte_total"),
    )
    mat = F.col("_mat")
    present = mat.isNotNull()
    n_rows = F.size(mat)
    n_cols = F.array_max(F.transform(mat, lambda r: F.size(r)))
    total = F.aggregate(
        F.transform(mat, lambda r: F.aggregate(r, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x, F.lit(0)))),
        F.lit(0).cast("long"), lambda a, x: a + x,
    )
    out = agg.select(
        m,
        present.alias("present"),
        F.when(F.col("_cls").isNotNull(), F.size("_cls")).cast("int").alias("classes"),
        F.when(present, n_rows).cast("int").alias("n_rows"),
        F.when(present, F.coalesce(n_cols, F.lit(0))).cast("int").alias("n_cols"),
        F.when(present, total).alias("total"),
        "soporte_total",
    )
    valid = (
        F.col("present") & (F.col("n_rows") == F.col("classes")) & (F.col("n_cols") == F.col("classes"))
        & (F.col("total") == F.col("soporte_total"))
    )
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def accuracy_grade(acc: Column) -> Column:
    """Excelente above 0.9, Bueno above 0.75, Moderado above 0.6, otherwise Bajo."""
    return (
        F.when(acc > 0.9, F.lit("Excelente"))
        .when(acc > 0.75, F.lit("Bueno"))
        .when(acc > 0.6, F.lit("Moderado"))
        .otherwise(F.lit("Bajo"))
    )


def model_accuracy(cells: DataFrame) -> DataFrame:
    """Diagonal over total per model (0 when empty), with a four-level grade."""
    agg = cells.groupBy("modelo").agg(
        F.sum(F.when(F.col("row") == F.col("col"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("correct"),
        F.sum("n").cast("long").alias("total"),
    )
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")), F.lit(0.0))
    return agg.select("modelo", "correct", "total", acc.alias("accuracy"), accuracy_grade(acc).alias("grade"))


def top_confusion(cells: DataFrame) -> DataFrame:
    """Largest non-zero off-diagonal cell per model; ties go to the first in row-major order."""
    off = cells.filter((F.col("row") != F.col("col")) & (F.col("n") > 0))
    w = Window.partitionBy("modelo").orderBy(F.col("n").desc(), "row", "col")
    return (
        off.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("modelo", "actual", "predicted", "row", "col", "n")
    )


def mean_f1(report: DataFrame) -> DataFrame:
    """Mean F1 per (model, class) across stacked report rows, with the number of rows."""
    return report.groupBy("modelo", "clase").agg(
        F.avg("f1").alias("f1_mean"), F.count(F.lit(1)).alias("runs")
    )


def filter_report(report: DataFrame, models: list[str], classes: list[str]) -> DataFrame:
    """Rows of the selected models and classes; an empty list selects nothing."""
    if not models or not classes:
        return report.filter(F.lit(False))
    return report.filter(F.col("modelo").isin(list(models)) & F.col("clase").isin(list(classes)))
