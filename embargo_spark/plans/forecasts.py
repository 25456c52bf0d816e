"""Forecast jobs: twelve-month forecasts with bounds, their report figures, fitted
backtests and recursive forecasts, global and per bank, city or sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.calendar import month_label
from embargo_spark.functions.text import is_valid_month
from embargo_spark.operators import evaluation, forecast, series
from embargo_spark.operators.cleaning import report_view
from embargo_spark.plans import series as series_jobs
from embargo_spark.plans.series import NAIVE_CTE
from embargo_spark.session import stored, work_path
from embargo_spark.sources.results import read_result, write_result

HORIZON = 12


def _horizons(spark: SparkSession) -> DataFrame:
    return spark.range(1, HORIZON + 1).select(F.col("id").cast("int").alias("horizonte_meses"))


def persistence_forecast(spark: SparkSession, data_dir: str, target: str = "oficios") -> DataFrame:
    """Twelve months that repeat the last month's value, with bounds from the naive backtest's scale."""
    ft = series_jobs.monthly_feature_table(spark, data_dir)
    last = ft.agg(F.max_by(F.struct("month", target), "month")).scalar()
    scale = series_jobs.residual_scale(spark, data_dir).filter(F.col("target") == target).select("scale").scalar()
    pred = f"pred_{target}"
    fc = _horizons(spark).select(
        month_label(F.add_months(last["month"], F.col("horizonte_meses"))).alias("mes"),
        last[target].cast("double").alias(pred),
        scale.alias("scale"),
        "horizonte_meses",
    )
    return forecast.add_intervals(fc, pred).select(
        "mes", pred, "limite_inferior", "limite_superior", "nivel_confianza", "horizonte_meses"
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twelve-month notice forecast with capped bounds and confidence labels."""
    return persistence_forecast(spark, data_dir, "oficios")


def _interval_sql(target: str) -> str:
    return (
        f"WITH {NAIVE_CTE}, lb AS (SELECT real_{target} - pred_{target} AS e FROM nb), "
        f"h AS (SELECT {target} AS v FROM sp WHERE usable), "
        "sc AS (SELECT CASE WHEN (SELECT stddev_pop(e) FROM lb) IS NOT NULL AND (SELECT stddev_pop(e) FROM lb) <> 0 "
        "THEN (SELECT stddev_pop(e) FROM lb) WHEN (SELECT avg(abs(e)) FROM lb) IS NOT NULL AND (SELECT avg(abs(e)) FROM lb) <> 0 "
        "THEN (SELECT avg(abs(e)) FROM lb) ELSE greatest(1.0, coalesce((SELECT stddev_pop(v) FROM h), 0)) END AS s), "
        f"last AS (SELECT month, CAST({target} AS DOUBLE) AS p FROM ft ORDER BY month DESC LIMIT 1), "
        "hz AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 13)), "
        "b AS (SELECT strftime(last.month + to_months(hz.h), '%Y-%m') AS mes, p, h, CASE WHEN s <= 0 THEN 1 ELSE s END AS s "
        "FROM hz, last, sc), "
        "c AS (SELECT *, least(1.96 * s * sqrt(h), greatest(1.35 * p, 500)) AS half FROM b) "
        f"SELECT mes, round(p, 2) AS pred_{target}, round(greatest(0, p - half), 2) AS limite_inferior, "
        "round(p + half, 2) AS limite_superior, CASE WHEN h <= 3 THEN 'Alta' WHEN h <= 6 THEN 'Media' ELSE 'Baja' END "
        "AS nivel_confianza, h AS horizonte_meses FROM c"
    )


FORECAST_INTERVALS_SQL = _interval_sql("oficios")


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the notice forecast."""
    return forecast.forecast_kpis(forecast_intervals(spark, data_dir), "pred_oficios")


FORECAST_KPIS_SQL = (
    f"WITH fc AS ({FORECAST_INTERVALS_SQL}) SELECT max(mes) FILTER (WHERE horizonte_meses = 1) AS next_mes, "
    "CAST(floor(max(pred_oficios) FILTER (WHERE horizonte_meses = 1)) AS BIGINT) AS next_pred, "
    "CAST(floor(max((limite_superior - limite_inferior) / 2) FILTER (WHERE horizonte_meses = 1)) AS BIGINT) AS next_half_width, "
    "CAST(floor(sum(pred_oficios) FILTER (WHERE horizonte_meses <= 3)) AS BIGINT) AS next3_total, "
    "CAST(floor(sum(pred_oficios)) AS BIGINT) AS total FROM fc"
)


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising, falling or stable label of the notice forecast."""
    return forecast.forecast_trend(forecast_intervals(spark, data_dir), "pred_oficios")


FORECAST_TREND_SQL = (
    f"WITH fc AS ({FORECAST_INTERVALS_SQL}), a AS (SELECT sum(pred_oficios) FILTER (WHERE horizonte_meses <= 3) / 3.0 AS short, "
    "avg(pred_oficios) FILTER (WHERE horizonte_meses > (SELECT max(horizonte_meses) FROM fc) - 4) AS long FROM fc) "
    "SELECT short, long, CASE WHEN long > short THEN 'Creciente' WHEN long < short THEN 'Decreciente' ELSE 'Estable' END AS trend FROM a"
)


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of the notice forecast with an interval label."""
    return forecast.forecast_table(forecast_intervals(spark, data_dir), "pred_oficios")


FORECAST_TABLE_SQL = (
    f"WITH fc AS ({FORECAST_INTERVALS_SQL}) SELECT mes, CAST(floor(pred_oficios) AS BIGINT) AS prediccion, "
    "'[' || CAST(CAST(floor(limite_inferior) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(floor(limite_superior) AS BIGINT) AS VARCHAR) || ']' "
    "AS intervalo, nivel_confianza, horizonte_meses FROM fc"
)


def _store(df: DataFrame, name: str) -> DataFrame:
    """Write one result table to a fresh folder of this run and read it back."""
    path = work_path(df.sparkSession, name)
    write_result(df, path)
    return read_result(df.sparkSession, path, name)


def stored_rollup(spark: SparkSession, data_dir: str, key: dict | None = None) -> DataFrame:
    """Monthly figures of all notices, or of each series of ``key``, counted once for all that reads them."""
    return stored(series.monthly_rollup(series_jobs.notices(spark, data_dir), key), "monthly_rollup")


def split_series(rollup: DataFrame, target: str, key: dict | None = None) -> DataFrame:
    """Feature rows of the monthly series ``rollup``, marked train or test.

    ``key`` gives a series for each of its values.  They all run to the same last
    month, zero-filled, so they share an origin and a test year.
    """
    keys = list(key or {})
    last = rollup.agg(F.max("month")).scalar() if keys else None
    features = series.feature_table(series.fill_month_gaps(rollup, keys, end=last), keys)
    return series.temporal_split(features, target, keys).cache()


def fitted_backtest(spark: SparkSession, data_dir: str, target: str, key: dict | None = None, model: str = "glm", rollup: DataFrame | None = None):
    """Feature table, backtest rows and fitted model of one target.

    ``rollup`` may pass a ``stored_rollup`` already made for another target.
    """
    sp = split_series(stored_rollup(spark, data_dir, key) if rollup is None else rollup, target, key)
    bt, fitted = forecast.backtest(sp, target, list(key or {}), model)
    return sp, bt, fitted


def _backtest_table(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    _, bt, _ = fitted_backtest(spark, data_dir, target)
    return _store(backtest_columns(bt, target), f"predicciones_{target}_validacion")


def backtest_columns(bt: DataFrame, target: str, keys: list[str] | None = None) -> DataFrame:
    """Backtest rows under the column names of the stored table."""
    return bt.select(*(keys or []), "mes", F.col("real").cast("long").alias(f"real_{target}"), F.col("pred").alias(f"pred_{target}"))


def fitted_tables(
    spark: SparkSession, data_dir: str, target: str, horizon: int = HORIZON, key: dict | None = None, rollup: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Backtest and forecast of one target by table name; both empty where no backtest is possible.

    With a ``key``, one shared model serves all of its series, and its columns come first.
    """
    keys = list(key or {})
    sp, bt, fitted = fitted_backtest(spark, data_dir, target, key, rollup=rollup)
    if fitted is None or bt.isEmpty():
        fc = spark.createDataFrame([], _forecast_schema(keys, f"pred_{target}"))
    else:
        fc = model_forecast(sp, bt, target, keys, horizon=horizon)
    return {
        f"predicciones_{target}_validacion": backtest_columns(bt, target, keys),
        f"predicciones_{target}_futuro": fc,
    }


def oficios_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model of monthly notices fitted on training years, scored one step ahead on the test year."""
    return _backtest_table(spark, data_dir, "oficios")


def demandados_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model of monthly distinct defendants fitted on training years, scored on the test year."""
    return _backtest_table(spark, data_dir, "demandados")


def model_forecast(sp: DataFrame, bt: DataFrame, target: str, keys: list[str] | None = None, model: str = "glm", horizon: int = HORIZON) -> DataFrame:
    """Refit on all usable rows, forecast recursively and add bounds from the backtest's residual scale."""
    keys = keys or []
    pred = f"pred_{target}"
    spark = sp.sparkSession
    usable_rows = sp.filter(forecast.usable(target))
    fitted = forecast.fit(usable_rows, target, model)
    if fitted is None:
        return spark.createDataFrame([], _forecast_schema(keys, pred))
    fc = forecast.recursive_forecast(sp, fitted, target, keys, horizon)
    history = usable_rows.select(*keys, F.col(target).alias("value"))
    scale = evaluation.residual_scale(bt, history, keys)
    cond: Column = F.lit(True)
    s = scale.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "scale")
    for k in keys:
        cond = cond & fc[k].eqNullSafe(s[f"_s_{k}"])
    joined = fc.join(s, cond, "left").withColumn("scale", F.coalesce("scale", F.lit(1.0)))
    out = forecast.add_intervals(joined.withColumnRenamed("pred", pred), pred)
    return out.select(*keys, "mes", pred, "limite_inferior", "limite_superior", "nivel_confianza", "horizonte_meses")


def _forecast_schema(keys: list[str], pred: str) -> str:
    cols = [f"{k} string" for k in keys] + [
        "mes string", f"{pred} double", "limite_inferior double", "limite_superior double",
        "nivel_confianza string", "horizonte_meses int",
    ]
    return ", ".join(cols)


def _forecast_table(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    name = f"predicciones_{target}_futuro"
    return _store(fitted_tables(spark, data_dir, target)[name], name)


def oficios_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month recursive forecast of monthly notices with widening bounds."""
    return _forecast_table(spark, data_dir, "oficios")


def demandados_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month recursive forecast of monthly distinct defendants with widening bounds."""
    return _forecast_table(spark, data_dir, "demandados")


def keyed_forecast(spark: SparkSession, data_dir: str, key: dict, model: str = "glm") -> DataFrame:
    """Forecast notices twelve months ahead for every series of ``key`` with one shared model."""
    sp, bt, _ = fitted_backtest(spark, data_dir, "oficios", key, model)
    return model_forecast(sp, bt, "oficios", list(key), model)


def keyed_backtest(spark: SparkSession, data_dir: str, key: dict, model: str = "glm") -> DataFrame:
    """One shared count model's one-step-ahead backtest for every series of ``key``.

    The model is fitted on the training years of all series at once and scored
    on each series' test-year months.
    """
    return fitted_backtest(spark, data_dir, "oficios", key, model)[1]


def keyed_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the shared notice model's backtest for every bank's series."""
    bt = keyed_backtest(spark, data_dir, series_jobs.bank_key())
    return evaluation.error_metrics(bt, ["bank"]).drop("pearson_r")


def keyed_notice_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month notice forecasts for every bank's series at once."""
    return keyed_forecast(spark, data_dir, series_jobs.bank_key())


def keyed_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month notice forecasts for every city's series at once."""
    return keyed_forecast(spark, data_dir, series_jobs.city_key())


def keyed_sender_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month notice forecasts for every sender's series at once."""
    return keyed_forecast(spark, data_dir, series_jobs.sender_key())


def forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the last twelve months against a forecast made before them, with months outside its bounds marked."""
    monthly = series.labelled_series(report_view(series_jobs.notices(spark, data_dir)), "ciudad")
    return forecast.held_out_forecast(monthly, "ciudad")


PLAN_LEVELS = ["entidad_bancaria", "ciudad", "entidad_remitente"]


def volume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices expected in the next twelve months in total and by bank, city and sender, with figures that add up."""
    report = report_view(series_jobs.notices(spark, data_dir)).filter(is_valid_month(F.col("mes")))
    # Rows are counted once by all levels together; each level then adds up those counts.
    cells = report.groupBy("mes", *PLAN_LEVELS).agg(F.count("*").alias("n"))
    levels = [F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("value"))]
    levels += [F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in PLAN_LEVELS]
    rows = cells.select(F.to_date(F.concat("mes", F.lit("-01"))).alias("month"), "n", F.explode(F.array(*levels)).alias("s"))
    counts = rows.groupBy("s.level", "s.value", "month").agg(F.sum("n").alias("notices"))
    plan = forecast.additive_forecast(counts, ["level", "value"], F.col("level") == "total")
    return stored(plan.withColumnRenamed("pred", "pred_oficios").select(
        "level", "value", "mes", "horizonte_meses", "pred_oficios", "limite_inferior", "limite_superior",
    ), "volume_plan")
