"""Monthly series jobs: rollups by bank-date month (global and keyed), gap filling,
lags and trailing means, the train/test split and previous-month backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.text import category, strip
from embargo_spark.operators import evaluation, reports, series
from embargo_spark.operators.cleaning import report_view
from embargo_spark.plans.sql import REPORT_VIEW_CTE, category_sql, strip_sql, valid_month_sql
from embargo_spark.session import read_table


def bank_key() -> dict:
    """Series key of a bank: trimmed and upper-cased, junk kept, null as null."""
    return {"bank": F.upper(strip(F.col("entidad_bancaria")))}


def city_key() -> dict:
    """Series key of a city: cleaned as a category."""
    return {"city": category(F.col("ciudad"))}


def sender_key() -> dict:
    """Series key of a sender: cleaned as a category."""
    return {"sender": category(F.col("entidad_remitente"))}


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored notice table."""
    return read_table(spark, data_dir, "notices")


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank-date month: notices with an id, exact distinct defendants, amount."""
    return series.monthly_rollup(notices(spark, data_dir))


def _rollup_sql(key_expr: str | None = None, key: str | None = None) -> str:
    select_key = f"{key_expr} AS {key}, " if key else ""
    group = "1, 2" if key else "1"
    return (
        f"SELECT {select_key}CAST(date_trunc('month', fecha_banco) AS DATE) AS month, count(id) AS notices, "
        "count(DISTINCT identificacion) AS defendants, CAST(sum(montoaembargar) AS DECIMAL(38,2)) AS amount "
        f"FROM notices WHERE fecha_banco IS NOT NULL GROUP BY {group}"
    )


MONTHLY_ROLLUP_SQL = _rollup_sql()


def monthly_rollup_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank and bank-date month: notices with an id, distinct defendants, amount."""
    return series.monthly_rollup(notices(spark, data_dir), bank_key())


MONTHLY_ROLLUP_BY_BANK_SQL = _rollup_sql(f"upper({strip_sql('entidad_bancaria')})", "bank")


def monthly_rollup_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and bank-date month: notices with an id, distinct defendants, amount."""
    return series.monthly_rollup(notices(spark, data_dir), city_key())


MONTHLY_ROLLUP_BY_CITY_SQL = _rollup_sql(category_sql("ciudad"), "city")


def monthly_rollup_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and bank-date month; the dominant sender is spread by defendant."""
    return series.monthly_rollup(notices(spark, data_dir), sender_key())


MONTHLY_ROLLUP_BY_SENDER_SQL = _rollup_sql(category_sql("entidad_remitente"), "sender")


def distinct_defendants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank-date month: exact notices and estimated distinct defendants."""
    return series.distinct_defendants_approx(notices(spark, data_dir))


def monthly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly series with lags, trailing means and calendar features."""
    return series.monthly_feature_table(notices(spark, data_dir))


# CTE ``ft``: the gap-free global series with lags, trailing means and calendar.
FEATURE_TABLE_CTE = (
    f"r AS ({MONTHLY_ROLLUP_SQL}), "
    "cal AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series("
    "(SELECT min(month) FROM r), (SELECT max(month) FROM r), INTERVAL 1 MONTH)), "
    "s AS (SELECT cal.month, coalesce(r.notices, 0) AS oficios, coalesce(r.defendants, 0) AS demandados, "
    "CAST(coalesce(r.amount, 0) AS DECIMAL(38,2)) AS monto FROM cal LEFT JOIN r ON r.month = cal.month), "
    "ft AS (SELECT month, CAST(year(month) AS INTEGER) AS anio, CAST(month(month) AS INTEGER) AS mes_num, "
    "strftime(month, '%Y-%m') AS mes_label, oficios, demandados, monto, "
    "lag(oficios, 1) OVER w AS oficios_lag1, lag(oficios, 2) OVER w AS oficios_lag2, lag(oficios, 3) OVER w AS oficios_lag3, "
    "avg(oficios) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS oficios_ma3, "
    "lag(demandados, 1) OVER w AS demandados_lag1, lag(demandados, 2) OVER w AS demandados_lag2, "
    "lag(demandados, 3) OVER w AS demandados_lag3, "
    "avg(demandados) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS demandados_ma3, "
    "sin(2 * pi() * month(month) / 12) AS mes_sin, cos(2 * pi() * month(month) / 12) AS mes_cos "
    "FROM s WINDOW w AS (ORDER BY month))"
)
MONTHLY_FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM ft"


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's series zero-filled from its first to its last month."""
    return series.fill_month_gaps(monthly_rollup_by_bank(spark, data_dir), ["bank"])


FILL_MONTH_GAPS_SQL = (
    f"WITH r AS ({MONTHLY_ROLLUP_BY_BANK_SQL}), spans AS (SELECT bank, min(month) AS a, max(month) AS b FROM r GROUP BY bank), "
    "cal AS (SELECT bank, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans) "
    "SELECT cal.bank, cal.month, coalesce(r.notices, 0) AS notices, coalesce(r.defendants, 0) AS defendants, "
    "CAST(coalesce(r.amount, 0) AS DECIMAL(38,2)) AS amount FROM cal LEFT JOIN r "
    "ON r.bank IS NOT DISTINCT FROM cal.bank AND r.month = cal.month"
)


def forward_fill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global series with missing months repeating the last observed month."""
    return series.forward_fill_months(monthly_rollup(spark, data_dir))


FORWARD_FILL_MONTHS_SQL = (
    f"WITH r AS ({MONTHLY_ROLLUP_SQL}), "
    "cal AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series("
    "(SELECT min(month) FROM r), (SELECT max(month) FROM r), INTERVAL 1 MONTH)), "
    "j AS (SELECT cal.month, r.notices, r.defendants, r.amount, r.month IS NOT NULL AS observed FROM cal LEFT JOIN r ON r.month = cal.month) "
    "SELECT month, last_value(notices IGNORE NULLS) OVER w AS notices, last_value(defendants IGNORE NULLS) OVER w AS defendants, "
    "last_value(amount IGNORE NULLS) OVER w AS amount, observed FROM j "
    "WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


def strict_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-month means that need all three previous months."""
    s = series.fill_month_gaps(monthly_rollup(spark, data_dir), [])
    s = series.add_trailing_mean(s, "notices", name="oficios_ma3_strict", strict=True)
    s = series.add_trailing_mean(s, "defendants", name="demandados_ma3_strict", strict=True)
    return s.select(
        "month", F.col("notices").alias("oficios"), "oficios_ma3_strict",
        F.col("defendants").alias("demandados"), "demandados_ma3_strict",
    )


STRICT_TRAILING_MEAN_SQL = (
    f"WITH {FEATURE_TABLE_CTE} SELECT month, oficios, "
    "CASE WHEN count(oficios) OVER w3 = 3 THEN avg(oficios) OVER w3 END AS oficios_ma3_strict, demandados, "
    "CASE WHEN count(demandados) OVER w3 = 3 THEN avg(demandados) OVER w3 END AS demandados_ma3_strict "
    "FROM ft WINDOW w3 AS (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"
)


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with its train/test split and usability flag."""
    return series.temporal_split(monthly_feature_table(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month marked train or test (the latest calendar year is test) and usable."""
    return split_table(spark, data_dir).select("month", "anio", "split", "usable")


SPLIT_CTE = (
    f"{FEATURE_TABLE_CTE}, sp AS (SELECT *, CASE WHEN anio = (SELECT max(anio) FROM ft) THEN 'test' ELSE 'train' END AS split, "
    "(oficios_lag1 IS NOT NULL AND oficios_lag2 IS NOT NULL AND oficios_lag3 IS NOT NULL AND oficios_ma3 IS NOT NULL) AS usable FROM ft)"
)
TEMPORAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT month, anio, split, usable FROM sp"


def training_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid month labels outside the backtest months, with their notice counts."""
    test = split_table(spark, data_dir).filter(F.col("split") == "test").select(F.col("mes_label").alias("mes"))
    volume = reports.monthly_volume(report_view(notices(spark, data_dir)))
    return volume.join(test, "mes", "left_anti").select("mes", "notices")


TRAINING_MONTHS_SQL = (
    f"WITH {SPLIT_CTE}, {REPORT_VIEW_CTE}, v AS (SELECT mes, count(*) AS notices FROM rv WHERE {valid_month_sql('mes')} GROUP BY mes) "
    "SELECT mes, notices FROM v WHERE mes NOT IN (SELECT mes_label FROM sp WHERE split = 'test')"
)


def naive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test months with three lags, predicted by the previous month's value."""
    sp = split_table(spark, data_dir)
    lags_ok = F.lit(True)
    for t in ("oficios", "demandados"):
        for k in (1, 2, 3):
            lags_ok = lags_ok & F.col(f"{t}_lag{k}").isNotNull()
    return sp.filter((F.col("split") == "test") & lags_ok)


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest table of the previous-month predictor for notices and defendants."""
    return naive_rows(spark, data_dir).select(
        F.col("mes_label").alias("mes"),
        F.col("oficios").alias("real_oficios"), F.col("oficios_lag1").cast("double").alias("pred_oficios"),
        F.col("demandados").alias("real_demandados"), F.col("demandados_lag1").cast("double").alias("pred_demandados"),
    )


NAIVE_CTE = (
    f"{SPLIT_CTE}, nb AS (SELECT mes_label AS mes, oficios AS real_oficios, CAST(oficios_lag1 AS DOUBLE) AS pred_oficios, "
    "demandados AS real_demandados, CAST(demandados_lag1 AS DOUBLE) AS pred_demandados FROM sp WHERE split = 'test' "
    "AND oficios_lag1 IS NOT NULL AND oficios_lag2 IS NOT NULL AND oficios_lag3 IS NOT NULL "
    "AND demandados_lag1 IS NOT NULL AND demandados_lag2 IS NOT NULL AND demandados_lag3 IS NOT NULL)"
)
NAIVE_BACKTEST_SQL = f"WITH {NAIVE_CTE} SELECT * FROM nb"


def _long_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    nb = naive_backtest(spark, data_dir)
    return nb.select(F.lit("oficios").alias("target"), F.col("real_oficios").alias("real"), F.col("pred_oficios").alias("pred")).unionByName(
        nb.select(F.lit("demandados").alias("target"), F.col("real_demandados").alias("real"), F.col("pred_demandados").alias("pred"))
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    sp = split_table(spark, data_dir).filter("usable")
    return sp.select(F.lit("oficios").alias("target"), F.col("oficios").alias("value")).unionByName(
        sp.select(F.lit("demandados").alias("target"), F.col("demandados").alias("value"))
    )


def residual_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual scale of the previous-month backtest for each target, with fallbacks."""
    targets = spark.createDataFrame([("oficios",), ("demandados",)], "target string")
    hist = _history(spark, data_dir)
    hist = targets.join(hist, "target", "left")
    return evaluation.residual_scale(_long_backtest(spark, data_dir), hist, ["target"])


RESIDUAL_SCALE_SQL = (
    f"WITH {NAIVE_CTE}, lb AS (SELECT 'oficios' AS target, real_oficios AS real, pred_oficios AS pred FROM nb "
    "UNION ALL SELECT 'demandados', real_demandados, pred_demandados FROM nb), "
    "h AS (SELECT 'oficios' AS target, oficios AS v FROM sp WHERE usable UNION ALL SELECT 'demandados', demandados FROM sp WHERE usable), "
    "t AS (SELECT 'oficios' AS target UNION ALL SELECT 'demandados'), "
    "e AS (SELECT t.target, (SELECT stddev_pop(real - pred) FROM lb WHERE lb.target = t.target) AS sd, "
    "(SELECT avg(abs(real - pred)) FROM lb WHERE lb.target = t.target) AS mae, "
    "(SELECT stddev_pop(v) FROM h WHERE h.target = t.target) AS hs FROM t) "
    "SELECT target, CASE WHEN sd IS NOT NULL AND sd <> 0 THEN sd WHEN mae IS NOT NULL AND mae <> 0 THEN mae "
    "ELSE greatest(1.0, coalesce(hs, 0)) END AS scale, CASE WHEN sd IS NOT NULL AND sd <> 0 THEN 'std' "
    "WHEN mae IS NOT NULL AND mae <> 0 THEN 'mae' ELSE 'history' END AS method FROM e"
)


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the previous-month backtest per target."""
    return evaluation.error_metrics(_long_backtest(spark, data_dir), ["target"])


def _metrics_sql(source: str, keys: str, with_r: bool = True) -> str:
    r = (
        "CASE WHEN count(*) >= 2 AND stddev_pop(real) > 0 AND stddev_pop(pred) > 0 "
        "THEN covar_pop(real, pred) / (stddev_pop(real) * stddev_pop(pred)) END AS pearson_r, "
        if with_r else ""
    )
    mean_actual = "avg(real) AS mean_actual, " if with_r else ""
    return (
        f"SELECT {keys}, count(*) AS n, sqrt(avg((real - pred) * (real - pred))) AS rmse, avg(abs(real - pred)) AS mae, "
        "100 * avg(CASE WHEN real <> 0 THEN abs(real - pred) / real END) AS mape, "
        "CASE WHEN var_pop(real) > 0 THEN 1 - sum((real - pred) * (real - pred)) / (var_pop(real) * count(*)) ELSE 0 END AS r2, "
        f"{r}{mean_actual}"
        "CASE WHEN 100 * avg(CASE WHEN real <> 0 THEN abs(real - pred) / real END) < 10 THEN 'Excelente' "
        "WHEN 100 * avg(CASE WHEN real <> 0 THEN abs(real - pred) / real END) < 20 THEN 'Aceptable' ELSE 'Mejorable' END AS grade "
        f"FROM {source} GROUP BY {keys}"
    )


ERROR_METRICS_SQL = (
    f"WITH {NAIVE_CTE}, lb AS (SELECT 'oficios' AS target, CAST(real_oficios AS DOUBLE) AS real, pred_oficios AS pred FROM nb "
    "UNION ALL SELECT 'demandados', CAST(real_demandados AS DOUBLE), pred_demandados FROM nb) " + _metrics_sql("lb", "target")
)


def bank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bank series zero-filled from each bank's first month to the global last month."""
    rollup = monthly_rollup_by_bank(spark, data_dir)
    last = rollup.agg(F.max("month")).scalar()
    return series.fill_month_gaps(rollup, ["bank"], end=last)


def keyed_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-month backtest metrics of notices for every bank's series."""
    s = series.add_lags(bank_series(spark, data_dir), "notices", (1,), ["bank"])
    last_year = s.agg(F.max(F.year("month"))).scalar()
    rows = s.filter((F.year("month") == last_year) & F.col("notices_lag1").isNotNull()).select(
        "bank", F.col("notices").cast("double").alias("real"), F.col("notices_lag1").cast("double").alias("pred")
    )
    return evaluation.error_metrics(rows, ["bank"]).drop("pearson_r", "mean_actual")


KEYED_ERROR_METRICS_SQL = (
    f"WITH r AS ({MONTHLY_ROLLUP_BY_BANK_SQL}), spans AS (SELECT bank, min(month) AS a, (SELECT max(month) FROM r) AS b FROM r GROUP BY bank), "
    "cal AS (SELECT bank, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans), "
    "s AS (SELECT cal.bank, cal.month, coalesce(r.notices, 0) AS notices FROM cal LEFT JOIN r ON r.bank IS NOT DISTINCT FROM cal.bank AND r.month = cal.month), "
    "l AS (SELECT bank, month, CAST(notices AS DOUBLE) AS real, CAST(lag(notices) OVER (PARTITION BY bank ORDER BY month) AS DOUBLE) AS pred FROM s), "
    "x AS (SELECT * FROM l WHERE year(month) = (SELECT max(year(month)) FROM r) AND pred IS NOT NULL) "
    + _metrics_sql("x", "bank", with_r=False)
)


def atypical_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a sender's notices jump or drop unusually against the three months before."""
    monthly = series.labelled_series(report_view(notices(spark, data_dir)), "entidad_remitente")
    return series.atypical_months(monthly, "entidad_remitente").withColumnRenamed("entidad_remitente", "sender")


ATYPICAL_MONTHS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, l AS (SELECT entidad_remitente AS sender, CAST(mes || '-01' AS DATE) AS month, count(*) AS n FROM rv "
    f"WHERE {valid_month_sql('mes')} GROUP BY 1, 2), "
    "c AS (SELECT sender, unnest(generate_series(min(month), (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS month FROM l GROUP BY sender), "
    "f AS (SELECT c.sender, c.month, coalesce(l.n, 0) AS n FROM c LEFT JOIN l ON c.sender = l.sender AND c.month = l.month), "
    "p AS (SELECT *, sum(n) OVER w AS previous, count(*) OVER w AS k FROM f WINDOW w AS (PARTITION BY sender ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)), "
    "d AS (SELECT sender, month, n, previous, 3 * n - previous AS change FROM p WHERE k = 3), "
    "q AS (SELECT sender, quantile_cont(change, 0.25) AS q1, quantile_cont(change, 0.75) AS q3 FROM d GROUP BY sender), "
    "b AS (SELECT sender, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE q1 < q3) "
    "SELECT sender, strftime(month, '%Y-%m') AS mes, CAST(n AS BIGINT) AS notices, CAST(previous AS BIGINT) AS previous, "
    "CAST(change AS BIGINT) AS change, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper "
    "FROM d JOIN b USING (sender) WHERE change < lower OR change > upper"
)


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how far each calendar month usually lies above or below an ordinary month."""
    return series.seasonal_factors(series.labelled_series(report_view(notices(spark, data_dir)), "ciudad"), "ciudad")


SEASONAL_FACTORS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, l AS (SELECT ciudad, CAST(mes || '-01' AS DATE) AS month, count(*) AS n FROM rv WHERE {valid_month_sql('mes')} GROUP BY 1, 2), "
    "c AS (SELECT ciudad, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month FROM l GROUP BY ciudad), "
    "f AS (SELECT ciudad, month, coalesce(n, 0) AS n FROM c LEFT JOIN l USING (ciudad, month)), "
    "t AS (SELECT a.ciudad, a.month, a.n, sum(b.n * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend "
    "FROM f a JOIN f b ON a.ciudad = b.ciudad AND b.month BETWEEN a.month - INTERVAL 6 MONTH AND a.month + INTERVAL 6 MONTH GROUP BY 1, 2, 3 HAVING count(*) = 13), "
    "m AS (SELECT ciudad, CAST(month(month) AS INTEGER) AS mes_num, count(*) AS ratios, avg(n / trend) AS mean FROM t WHERE trend > 0 GROUP BY 1, 2), "
    "y AS (SELECT ciudad, avg(mean) AS level FROM m GROUP BY ciudad HAVING count(*) = 12 AND avg(mean) > 0) "
    "SELECT ciudad, mes_num, ratios, mean / level AS factor FROM m JOIN y USING (ciudad)"
)
