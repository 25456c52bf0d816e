"""Monthly series by bank-date month, optionally keyed (per bank, city, sender).

The notice table is aggregated once into one row per (key, month); every
later step (gap filling, lags, trailing means, splits) runs on that small
series, partitioned by key, so it never touches notice-level rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.functions.calendar import month_cos, month_label, month_sin, month_start
from embargo_spark.functions.text import is_valid_month
from embargo_spark.session import stored

MEASURES = ["notices", "defendants", "amount"]
AMOUNT_SUM_TYPE = "decimal(38,2)"


def monthly_rollup(notices: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    """Per (key, bank-date month): rows with an id, exact distinct defendants, amount.

    Rows without a bank date are left out; stray years stay.  The distinct
    count is planned by Spark as an aggregation on (key, month, defendant)
    first, so a dominant key is spread over many tasks by defendant.
    """
    keys = keys or {}
    dated = notices.filter(F.col("fecha_banco").isNotNull()).select(
        *[expr.alias(name) for name, expr in keys.items()],
        month_start(F.col("fecha_banco")).alias("month"),
        "id", "identificacion", "montoaembargar",
    )
    return dated.groupBy(*keys, "month").agg(
        F.count("id").alias("notices"),
        F.count_distinct("identificacion").alias("defendants"),
        F.sum("montoaembargar").cast(AMOUNT_SUM_TYPE).alias("amount"),
    )


def distinct_defendants_approx(notices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per bank-date month: exact notices and a HyperLogLog++ distinct-defendant estimate."""
    dated = notices.filter(F.col("fecha_banco").isNotNull())
    return dated.groupBy(month_start(F.col("fecha_banco")).alias("month")).agg(
        F.count("id").alias("notices"),
        F.approx_count_distinct("identificacion", rsd).alias("defendants_approx"),
    )


def month_calendar(series: DataFrame, keys: list[str], end: Column | None = None) -> DataFrame:
    """Every month from each key's first month to its last (or to ``end``)."""
    spans = series.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    last = F.greatest(F.col("_last"), end) if end is not None else F.col("_last")
    return spans.select(
        *keys, F.explode(F.sequence(F.col("_first"), last, F.expr("interval 1 month"))).alias("month")
    )


def fill_month_gaps(
    series: DataFrame,
    keys: list[str] | None = None,
    measures: list[str] | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Zero-fill months missing between each key's first and last month (or ``end``)."""
    keys = keys or []
    measures = measures or MEASURES
    cal = month_calendar(series, keys, end).alias("c")
    s = series.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("month").alias("_s_month"), *measures)
    cond = F.lit(True)
    for k in keys:
        cond = cond & cal[k].eqNullSafe(s[f"_s_{k}"])
    cond = cond & (cal["month"] == s["_s_month"])
    joined = cal.join(s, cond, "left")
    out = [F.col(f"c.{k}").alias(k) for k in keys] + [F.col("c.month").alias("month")]
    for m in measures:
        dtype = dict(series.dtypes)[m]
        out.append(F.coalesce(F.col(m), F.lit(0).cast(dtype)).alias(m))
    return joined.select(*out)


def forward_fill_months(series: DataFrame, keys: list[str] | None = None, measures: list[str] | None = None) -> DataFrame:
    """Fill missing months with the last observed month's values; ``observed`` marks real months."""
    keys = keys or []
    measures = measures or MEASURES
    cal = month_calendar(series, keys).alias("c")
    s = series.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("month").alias("_s_month"), *measures)
    cond = F.lit(True)
    for k in keys:
        cond = cond & cal[k].eqNullSafe(s[f"_s_{k}"])
    cond = cond & (cal["month"] == s["_s_month"])
    joined = cal.join(s, cond, "left").select(
        *[F.col(f"c.{k}").alias(k) for k in keys], F.col("c.month").alias("month"),
        F.col("_s_month").isNotNull().alias("observed"), *measures,
    )
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *keys, "month",
        *[F.last(m, ignorenulls=True).over(w).alias(m) for m in measures],
        "observed",
    )


def add_lags(series: DataFrame, col: str, lags: tuple[int, ...] = (1, 2, 3), keys: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Values 1, 2 and 3 rows back within each key, ordered by month."""
    w = Window.partitionBy(*(keys or [])).orderBy("month")
    out = series
    for k in lags:
        out = out.withColumn(f"{prefix or col}_lag{k}", F.lag(col, k).over(w))
    return out


def add_trailing_mean(series: DataFrame, col: str, n: int = 3, keys: list[str] | None = None, name: str | None = None, strict: bool = False) -> DataFrame:
    """Mean of up to ``n`` previous values, current excluded; ``strict`` needs all ``n``."""
    w = Window.partitionBy(*(keys or [])).orderBy("month").rowsBetween(-n, -1)
    mean = F.avg(F.col(col).cast("double")).over(w)
    if strict:
        mean = F.when(F.count(F.col(col)).over(w) == n, mean)
    return series.withColumn(name or f"{col}_ma{n}", mean)


def add_calendar(series: DataFrame) -> DataFrame:
    """Year, month number, label, sine and cosine of each series month."""
    m = F.col("month")
    return (
        series.withColumn("anio", F.year(m).cast("int"))
        .withColumn("mes_num", F.month(m).cast("int"))
        .withColumn("mes_label", month_label(m))
        .withColumn("mes_sin", month_sin(F.month(m)))
        .withColumn("mes_cos", month_cos(F.month(m)))
    )


FEATURE_COLUMNS = [
    "month", "anio", "mes_num", "mes_label", "oficios", "demandados", "monto",
    "oficios_lag1", "oficios_lag2", "oficios_lag3", "oficios_ma3",
    "demandados_lag1", "demandados_lag2", "demandados_lag3", "demandados_ma3",
    "mes_sin", "mes_cos",
]


def feature_table(filled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lags, trailing means and calendar features of a gap-free series."""
    keys = keys or []
    s = filled.withColumnsRenamed({"notices": "oficios", "defendants": "demandados", "amount": "monto"})
    for target in ("oficios", "demandados"):
        s = add_lags(s, target, keys=keys)
        s = add_trailing_mean(s, target, keys=keys)
    s = add_calendar(s)
    return s.select(*keys, *FEATURE_COLUMNS)


def monthly_feature_table(notices: DataFrame, keys: dict[str, Column] | None = None, end: Column | None = None) -> DataFrame:
    """Gap-free monthly series with lags, trailing means and calendar features."""
    key_names = list(keys or {})
    rollup = monthly_rollup(notices, keys)
    filled = fill_month_gaps(rollup, key_names, end=end)
    return feature_table(filled, key_names)


MODEL_FEATURES = {
    target: ["anio", "mes_num", "mes_sin", "mes_cos", f"{target}_lag1", f"{target}_lag2", f"{target}_lag3", f"{target}_ma3"]
    for target in ("oficios", "demandados")
}


def temporal_split(features: DataFrame, target: str = "oficios", keys: list[str] | None = None) -> DataFrame:
    """Add ``split`` (the latest calendar year is 'test') and ``usable`` (all features present).

    The latest year is taken over the whole table, so keyed series share one test year.
    """
    last_year = features.agg(F.max("anio")).scalar()
    usable = F.lit(True)
    for c in MODEL_FEATURES[target]:
        usable = usable & F.col(c).isNotNull()
    return features.withColumn(
        "split", F.when(F.col("anio") == last_year, F.lit("test")).otherwise(F.lit("train"))
    ).withColumn("usable", usable)


def labelled_series(report: DataFrame, key: str) -> DataFrame:
    """(key, month, notices) per month label of a report view, with 0 from each key's first label to the last of all."""
    labels = report.filter(is_valid_month(F.col("mes"))).groupBy(key, "mes").agg(F.count("*").alias("notices"))
    series = stored(labels.select(key, F.to_date(F.concat("mes", F.lit("-01"))).alias("month"), "notices"), "labelled_series")
    last = series.agg(F.max("month")).first()[0]
    return fill_month_gaps(series, [key], ["notices"], end=F.lit(last).cast("date"))


def atypical_months(series: DataFrame, key: str, k: float = 1.5) -> DataFrame:
    """Months whose notices differ from the three before them more than the key's own changes usually do.

    ``series`` is gap-free.  A change is three times a month's notices less those
    of the three months before.  Changes outside the quartiles by more than ``k``
    times their distance are atypical; a key whose quartiles meet has none.
    """
    before = Window.partitionBy(key).orderBy("month").rowsBetween(-3, -1)
    changes = series.select(key, "month", "notices", F.sum("notices").over(before).alias("previous"), F.count("*").over(before).alias("_n"))
    changes = changes.filter("_n = 3").withColumn("change", 3 * F.col("notices") - F.col("previous"))
    fences = changes.groupBy(key).agg(F.percentile("change", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    fences = fences.filter(q1 < q3).select(key, (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))
    found = changes.join(fences, key).filter((F.col("change") < F.col("lower")) | (F.col("change") > F.col("upper")))
    return found.select(key, month_label(F.col("month")).alias("mes"), "notices", "previous", "change", "lower", "upper")


def seasonal_factors(series: DataFrame, key: str) -> DataFrame:
    """How far each calendar month usually lies above or below an ordinary month of the key.

    ``series`` is gap-free.  A month is compared with its trend, the mean of the
    twelve months around it, in which the outermost two count half.  A key has
    rows only if every calendar month could be compared and not all are zero.
    """
    order = Window.partitionBy(key).orderBy("month")
    near, wide = order.rowsBetween(-5, 5), order.rowsBetween(-6, 6)
    around = series.select(
        key, F.month("month").alias("mes_num"), "notices", F.count("*").over(wide).alias("_n"),
        (F.sum("notices").over(near) + F.sum("notices").over(wide)).alias("_twice"),
    )
    ratios = around.filter("_n = 13 and _twice > 0").withColumn("_ratio", F.col("notices") * 24 / F.col("_twice"))
    means = ratios.groupBy(key, "mes_num").agg(F.count("*").alias("ratios"), F.avg("_ratio").alias("_mean"))
    year = Window.partitionBy(key)
    means = means.select("*", F.count("*").over(year).alias("_months"), F.avg("_mean").over(year).alias("_level"))
    return means.filter("_months = 12 and _level > 0").select(key, "mes_num", "ratios", (F.col("_mean") / F.col("_level")).alias("factor"))
