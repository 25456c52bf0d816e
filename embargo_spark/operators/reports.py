"""Dashboard reports over the report view: key figures, rankings, distributions.

All reports aggregate before they order or rank, so windows without a
partition only ever run over one row per category value or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.functions.categories import (
    DOCUMENT_CLASSES,
    STATUS_ORDER,
    TYPE_ORDER,
    canonical_status,
    canonical_type,
    document_class,
    order_position,
)
from embargo_spark.functions.text import is_valid_month, strip
from embargo_spark.operators.quantiles import exact_quantiles
from embargo_spark.schema import BANKS
from embargo_spark.session import stored

AMOUNT_SUM_TYPE = "decimal(38,2)"


def _share(n: str = "n", over: Window | None = None):
    total = F.sum(n).over(over if over is not None else Window.partitionBy(F.lit(1)))
    return F.coalesce(F.try_divide(F.col(n).cast("double"), total.cast("double")), F.lit(0.0))


def kpi_summary(view: DataFrame) -> DataFrame:
    """One row of headline figures; an empty input gives zeros.

    Active means the status equals ACTIVO; judicial and administrative counts
    match by substring on the type (so EXTRAJUDICIAL counts as judicial), and
    notices per month divide by every distinct month label, junk included.
    """
    status = F.upper(strip(F.col("estado_embargo")))
    kind = F.upper(F.col("tipo_embargo"))
    agg = view.agg(
        F.count(F.lit(1)).alias("notices"),
        F.sum("montoaembargar").alias("_amount"),
        F.count_if(status == "ACTIVO").alias("active"),
        F.count_if(F.col("es_cliente") == 1).alias("clients"),
        F.count_distinct("mes").alias("_months"),
        F.count_if(kind.contains("JUDICIAL")).alias("judicial"),
        F.count_if(kind.contains("COACTIVO")).alias("coactivo"),
    )
    zero = F.lit(0.0)
    return agg.select(
        "notices",
        F.coalesce(F.col("_amount"), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("amount_total"),
        F.coalesce(F.try_divide(F.col("_amount").cast("double"), F.col("notices")), zero).alias("amount_mean"),
        "active",
        "clients",
        F.coalesce(F.try_divide(F.col("clients") * 100.0, F.col("notices")), zero).alias("client_pct"),
        F.coalesce(F.try_divide(F.col("notices").cast("double"), F.col("_months")), zero).alias("notices_per_month"),
        "judicial",
        "coactivo",
    )


def monthly_volume(view: DataFrame) -> DataFrame:
    """Per valid month label: notices, exact distinct defendants, and date order."""
    counts = (
        view.filter(is_valid_month(F.col("mes")))
        .groupBy("mes")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.count_distinct("identificacion").alias("defendants"),
        )
    )
    return counts.select(
        "mes",
        F.row_number().over(Window.orderBy("mes")).cast("int").alias("ordinal"),
        "notices",
        "defendants",
    )


def type_distribution(view: DataFrame) -> DataFrame:
    """Count and share per canonical type; unmapped types are left out."""
    counts = (
        view.select(canonical_type(F.col("tipo_embargo")).alias("tipo"))
        .filter(F.col("tipo").isNotNull())
        .groupBy("tipo")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select("tipo", "n", _share().alias("share"))


def status_distribution(view: DataFrame) -> DataFrame:
    """Count per canonical status with its business-order position."""
    counts = (
        view.select(canonical_status(F.col("estado_embargo")).alias("estado"))
        .filter(F.col("estado").isNotNull())
        .groupBy("estado")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select("estado", order_position(F.col("estado"), STATUS_ORDER).alias("position"), "n")


def client_distribution(view: DataFrame) -> DataFrame:
    """Count and share of client and non-client rows, labelled by value."""
    counts = view.groupBy("es_cliente").agg(F.count(F.lit(1)).alias("n"))
    label = F.when(F.col("es_cliente") == 1, F.lit("Cliente")).otherwise(F.lit("No Cliente"))
    return counts.select("es_cliente", label.alias("label"), "n", _share().alias("share"))


def amount_by_city(view: DataFrame) -> DataFrame:
    """Exact amount total and row count per city, ranked by amount."""
    sums = view.groupBy("ciudad").agg(
        F.sum("montoaembargar").cast(AMOUNT_SUM_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("n"),
    )
    order = Window.orderBy(F.col("amount").desc(), F.col("ciudad").asc())
    return sums.select("ciudad", "amount", "n", F.row_number().over(order).cast("int").alias("rank"))


def top_cities_by_amount(view: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with the largest amount total (a top-k report)."""
    sums = view.groupBy("ciudad").agg(F.sum("montoaembargar").cast(AMOUNT_SUM_TYPE).alias("amount"))
    top = sums.orderBy(F.col("amount").desc(), F.col("ciudad").asc()).limit(k)
    order = Window.orderBy(F.col("amount").desc(), F.col("ciudad").asc())
    return top.select("ciudad", "amount", F.row_number().over(order).cast("int").alias("rank"))


def city_bank_crosstab(view: DataFrame, rows: int = 10) -> DataFrame:
    """City-by-bank counts, zero-filled, for the first ``rows`` cities alphabetically.

    The city list is a top-k of at most ``rows`` values, so it is broadcast.
    The bank list is the distinct bank values of the view, carried as one
    sorted array through a scalar subquery and exploded next to each city.
    """
    cities = view.select("ciudad").distinct().orderBy("ciudad").limit(rows)
    banks = view.agg(F.array_sort(F.collect_set("entidad_bancaria")).alias("b")).scalar()
    grid = cities.select("ciudad", F.explode(banks).alias("entidad_bancaria"))
    counts = (
        view.join(F.broadcast(cities), "ciudad", "left_semi")
        .groupBy("ciudad", "entidad_bancaria")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, ["ciudad", "entidad_bancaria"], "left").select(
        "ciudad", "entidad_bancaria", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def zero_amount_profile(view: DataFrame) -> DataFrame:
    """Zero, positive and negative amount counts and the zero share."""
    a = F.col("montoaembargar")
    agg = view.agg(
        F.count_if(a == 0).alias("zero"),
        F.count_if(a > 0).alias("positive"),
        F.count_if(a < 0).alias("negative"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "zero", "positive", "negative",
        (F.col("positive") + F.col("negative")).alias("nonzero"),
        "total",
        F.coalesce(F.try_divide(F.col("zero").cast("double"), F.col("total")), F.lit(0.0)).alias("zero_share"),
    )


def positive_amounts(view: DataFrame) -> DataFrame:
    """Positive amounts of the view as doubles, one row per notice."""
    return view.filter(F.col("montoaembargar") > 0).select(
        F.col("montoaembargar").cast("double").alias("amount")
    )


def stored_amounts(view: DataFrame) -> DataFrame:
    """Positive amounts as a table of one column, so that reports of several steps read the notices once."""
    return stored(positive_amounts(view), "positive_amounts")


def amount_stats(view: DataFrame) -> DataFrame:
    """n, min, max, mean, exact median and quartiles, sample stddev of positive amounts."""
    values = stored_amounts(view)
    q = exact_quantiles(values, "amount", {"median": 0.5, "q1": 0.25, "q3": 0.75})
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.avg("amount").alias("mean"),
        F.lit(q["median"]).cast("double").alias("median"),
        F.lit(q["q1"]).cast("double").alias("q1"),
        F.lit(q["q3"]).cast("double").alias("q3"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("amount")).alias("stddev"),
    )


def amount_stats_approx(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact n, min and max with approximate quartiles and median (rank error ≤ n/accuracy)."""
    values = positive_amounts(view)
    agg = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "n", "min", "max",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def tukey_fences(values: DataFrame, k: float = 1.5) -> dict[str, float | None]:
    """Exact q1 and q3 of ``amount`` and the fences around them (None without values)."""
    q = exact_quantiles(values, "amount", {"q1": 0.25, "q3": 0.75})
    if q["q1"] is None:
        return {"q1": None, "q3": None, "lower": None, "upper": None}
    iqr = q["q3"] - q["q1"]
    return {**q, "lower": max(0.0, q["q1"] - k * iqr), "upper": q["q3"] + k * iqr}


def amount_outliers(view: DataFrame, k: float = 1.5) -> DataFrame:
    """Tukey fences with inlier and outlier counts and the outlier share."""
    values = stored_amounts(view)
    f = tukey_fences(values, k)
    x = F.col("amount")
    inside = x.between(F.lit(f["lower"]), F.lit(f["upper"])) if f["lower"] is not None else F.lit(False)
    counts = values.agg(
        F.count_if(inside).alias("inliers"),
        F.count(F.lit(1)).alias("_all"),
    )
    return counts.select(
        *[F.lit(f[c]).cast("double").alias(c) for c in ("q1", "q3", "lower", "upper")],
        "inliers",
        (F.col("_all") - F.col("inliers")).alias("outliers"),
        F.try_divide((F.col("_all") - F.col("inliers")).cast("double"), F.col("_all")).alias("outlier_share"),
    )


def amount_inliers(view: DataFrame, k: float = 1.5) -> DataFrame:
    """Positive amounts within the Tukey fences."""
    values = stored_amounts(view)
    f = tukey_fences(values, k)
    if f["lower"] is None:
        return values
    return values.filter(F.col("amount").between(F.lit(f["lower"]), F.lit(f["upper"])))


def amount_histogram(view: DataFrame, bins: int = 50, k: float = 1.5) -> DataFrame:
    """Counts of inlier amounts in ``bins`` equal bins from their minimum to their maximum.

    Bin i holds m + (i−1)·w <= x < m + i·w; the maximum goes to the last bin.
    A value is placed by division and then checked against both edges, so
    floating-point rounding never puts it in a neighbouring bin.
    """
    values = amount_inliers(view, k)
    stats = values.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"), F.count(F.lit(1)).alias("c")).first()
    if stats["c"] == 0:
        return view.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    m, big_m = F.lit(stats["lo"]), F.lit(stats["hi"])
    w = (big_m - m) / F.lit(bins)
    x = F.col("amount")
    guess = F.when(w > 0, F.floor((x - m) / w) + 1).otherwise(F.lit(1))
    fixed = (
        F.when((guess > 1) & (x < m + (guess - 1) * w), guess - 1)
        .when((w > 0) & (x >= m + guess * w), guess + 1)
        .otherwise(guess)
    )
    binned = values.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = view.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return grid.join(counts, "bin", "left").select(
        "bin",
        (m + (b - 1) * w).alias("lower"),
        (m + b * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def null_profile(notices: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column, over every row."""
    cols = cols or ["mes", "identificacion", "tipo_embargo", "estado_embargo", "es_cliente"]
    agg = notices.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = agg.unpivot("_rows", cols, "column", "nulls")
    return long.select(
        "column", "nulls",
        F.coalesce(F.try_divide(F.col("nulls") * 100.0, F.col("_rows")), F.lit(0.0)).alias("pct"),
    )


def dataset_profile(notices: DataFrame) -> DataFrame:
    """Rows, columns, valid and invalid month labels, month range and distinct defendants."""
    valid = is_valid_month(F.col("mes"))
    valid_mes = F.when(valid, F.col("mes"))
    agg = notices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(valid_mes).alias("_months"),
        F.min(valid_mes).alias("first_month"),
        F.max(valid_mes).alias("last_month"),
        F.count_distinct(F.when(valid, F.col("identificacion"))).alias("_defendants"),
    )
    has_valid = F.col("valid_rows") > 0
    return agg.select(
        "rows",
        F.lit(len(notices.columns)).alias("columns"),
        "valid_rows",
        (F.col("rows") - F.col("valid_rows")).alias("invalid_rows"),
        F.when(has_valid, F.col("_months")).alias("months"),
        "first_month",
        "last_month",
        F.when(has_valid, F.col("_defendants")).alias("defendants"),
    )


def top_values(view: DataFrame, facets: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each facet column (a top-k report)."""
    facets = facets or ["ciudad", "funcionario", "entidad_remitente", "tipo_documento"]
    long = view.select(*facets).unpivot([], facets, "facet", "value")
    counts = long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("facet").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("facet", "value", "n", "rank")


def bank_ranking(view: DataFrame, banks: list[str] | None = None) -> DataFrame:
    """Allowed banks ranked by notice count; junk bank values are ignored."""
    bank = F.upper(strip(F.col("entidad_bancaria")))
    counts = (
        view.select(bank.alias("bank"))
        .filter(F.col("bank").isin(banks or BANKS))
        .groupBy("bank")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.orderBy(F.col("n").desc(), F.col("bank").asc())
    return counts.select("bank", "n", F.row_number().over(order).cast("int").alias("rank"))


def split_valid_months(notices: DataFrame) -> DataFrame:
    """Row count per distinct non-null month label, flagged valid or junk."""
    return (
        notices.filter(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("mes", is_valid_month(F.col("mes")).alias("valid"), "n")
    )


def monthly_type_share(view: DataFrame) -> DataFrame:
    """Share of each raw type among the rows of each valid month label."""
    counts = (
        view.filter(is_valid_month(F.col("mes")))
        .groupBy("mes", "tipo_embargo")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select("mes", "tipo_embargo", "n", _share(over=Window.partitionBy("mes")).alias("share"))


def facet_options(view: DataFrame) -> DataFrame:
    """The values each report filter offers, with their 1-based display position.

    One pass: the six facet values of every row are unpivoted to
    (facet, value) pairs and made distinct with one aggregation; ordering
    then runs on those few distinct pairs.  Banks, statuses, types and
    document classes follow their fixed display orders (only listed values
    present); cities sort by code point; months keep the valid labels in date
    order, or every label when none is valid.
    """
    facets = {
        "bank": F.upper(strip(F.col("entidad_bancaria"))),
        "city": F.col("ciudad"),
        "status": canonical_status(F.col("estado_embargo")),
        "type": canonical_type(F.col("tipo_embargo")),
        "document": document_class(F.col("tipo_documento")),
        "month": F.col("mes"),
    }
    wide = view.select(*[expr.alias(name) for name, expr in facets.items()])
    pairs = (
        wide.unpivot([], list(facets), "facet", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    orders = {"bank": BANKS, "status": STATUS_ORDER, "type": TYPE_ORDER, "document": DOCUMENT_CLASSES}
    fixed = F.lit(None).cast("int")
    for facet, order in orders.items():
        fixed = F.when(F.col("facet") == facet, order_position(F.col("value"), order)).otherwise(fixed)
    keyed = pairs.select("facet", "value", F.coalesce(fixed, F.lit(0)).alias("_key"))
    valid = is_valid_month(F.col("value"))
    keep = (
        F.when(F.col("facet").isin(list(orders)), F.col("_key") > 0)
        .when(F.col("facet") == "month", valid | ~F.bool_or(valid).over(Window.partitionBy("facet")))
        .otherwise(F.lit(True))
    )
    order = Window.partitionBy("facet").orderBy("_key", "value")
    return keyed.withColumn("_keep", keep).filter("_keep").select("facet", "value", F.row_number().over(order).cast("int").alias("position"))


def dashboard_cube(view: DataFrame) -> DataFrame:
    """Additive key figures per combination of the six filters; null is a value of its own."""
    kind = F.upper(F.col("tipo_embargo"))
    return view.groupBy(
        F.upper(strip(F.col("entidad_bancaria"))).alias("bank"), "ciudad",
        canonical_status(F.col("estado_embargo")).alias("status"), canonical_type(F.col("tipo_embargo")).alias("type"),
        document_class(F.col("tipo_documento")).alias("document"), "mes",
    ).agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(F.sum("montoaembargar"), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("amount_total"),
        F.count_if(F.upper(strip(F.col("estado_embargo"))) == "ACTIVO").alias("active"),
        F.count_if(F.col("es_cliente") == 1).alias("clients"),
        F.count_if(kind.contains("JUDICIAL")).alias("judicial"),
        F.count_if(kind.contains("COACTIVO")).alias("coactivo"),
    )


def open_garnishments(notices: DataFrame) -> DataFrame:
    """Per defendant, the garnishments that no release of the same sender and bank has lifted since.

    Releases are reduced to the latest per defendant, sender and bank before
    the join, so repeated releases multiply nothing.  A garnishment without
    sender, bank or date matches no release and stays open.
    """
    rows = notices.select(
        F.regexp_replace("identificacion", r"(?U)[.\s]", "").alias("defendant"), "entidad_remitente", "entidad_bancaria",
        "fecha_banco", "montoaembargar", document_class(F.col("tipo_documento")).alias("_class"),
    ).filter(F.col("defendant") != "")
    same = ["defendant", "entidad_remitente", "entidad_bancaria"]
    released = rows.filter(F.col("_class") == "Desembargo").groupBy(*same).agg(F.max("fecha_banco").alias("_released"))
    garnished = rows.filter(F.col("_class") == "Embargo").join(released, same, "left")
    still_open = garnished.filter(~F.coalesce(F.col("_released") >= F.col("fecha_banco"), F.lit(False)))
    return still_open.groupBy("defendant").agg(
        F.count(F.lit(1)).alias("notices"), F.sum("montoaembargar").cast(AMOUNT_SUM_TYPE).alias("amount"),
        F.sort_array(F.collect_set("entidad_bancaria")).alias("banks"), F.min("fecha_banco").alias("since"),
    )
