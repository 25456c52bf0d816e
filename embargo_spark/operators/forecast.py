"""Count forecasting of monthly series: model fit, backtest, recursive forecast, bounds.

One MLlib model serves every series of a keyed table, so fitting and scoring
are distributed over keys.  The recursion over the horizon is the only loop:
its state is one row per series (the last three values), and each step is a
``model.transform`` over that state, checkpointed in the shared folder so
the plan stays small and a lost executor recomputes one step, not the chain.
"""

from __future__ import annotations

import datetime
import math
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.functions.calendar import month_label
from embargo_spark.operators.evaluation import residual_scale
from embargo_spark.operators.series import MODEL_FEATURES, add_trailing_mean, fill_month_gaps
from embargo_spark.session import cut_lineage, stored

# Interval rule: z for a 95% band, cap on the half-width as a multiple of the
# prediction, and the floor of that cap.
Z_95 = 1.96
CAP_FACTOR = 1.35
CAP_FLOOR = 500.0


def confidence_label(h: Column) -> Column:
    """Alta up to 3 months ahead, Media up to 6, otherwise Baja."""
    return F.when(h <= 3, F.lit("Alta")).when(h <= 6, F.lit("Media")).otherwise(F.lit("Baja"))


def half_width(pred: Column, scale: Column, h: Column) -> Column:
    """Distance of the bounds from the prediction: min(1.96·s·√h, max(1.35·p, 500)); a scale of 0 or less becomes 1."""
    s = F.when(scale <= 0, F.lit(1.0)).otherwise(scale.cast("double"))
    return F.least(F.lit(Z_95) * s * F.sqrt(h.cast("double")), F.greatest(F.lit(CAP_FACTOR) * pred, F.lit(CAP_FLOOR)))


def add_intervals(forecast: DataFrame, pred: str, scale: str = "scale", horizon: str = "horizonte_meses") -> DataFrame:
    """Bounds that widen with √horizon and are capped by the prediction's size.

    half = min(1.96·s·√h, max(1.35·p, 500)); low = max(0, p − half);
    high = p + half; a scale of 0 or less becomes 1; all rounded to 2 places.
    """
    p = F.col(pred).cast("double")
    h = F.col(horizon)
    half = half_width(p, F.col(scale), h)
    return forecast.withColumn("limite_inferior", F.round(F.greatest(F.lit(0.0), p - half), 2)).withColumn(
        "limite_superior", F.round(p + half, 2)
    ).withColumn(pred, F.round(p, 2)).withColumn("nivel_confianza", confidence_label(h))


def forecast_kpis(forecast: DataFrame, pred: str, keys: list[str] | None = None) -> DataFrame:
    """Next month's value and half-width, first-three-month and whole-horizon totals, truncated."""
    h = F.col("horizonte_meses")
    first = h == 1
    agg = forecast.groupBy(*(keys or [])).agg(
        F.max(F.when(first, F.col("mes"))).alias("next_mes"),
        F.max(F.when(first, F.col(pred))).alias("_next"),
        F.max(F.when(first, (F.col("limite_superior") - F.col("limite_inferior")) / 2)).alias("_half"),
        F.sum(F.when(h <= 3, F.col(pred))).alias("_next3"),
        F.sum(pred).alias("_total"),
    )
    return agg.select(
        *(keys or []), "next_mes", _trunc("_next").alias("next_pred"), _trunc("_half").alias("next_half_width"),
        _trunc("_next3").alias("next3_total"), _trunc("_total").alias("total"),
    )


def _trunc(c: str) -> Column:
    """Truncate a non-negative figure to a whole number."""
    return F.floor(F.col(c)).cast("long")


def forecast_trend(forecast: DataFrame, pred: str, keys: list[str] | None = None) -> DataFrame:
    """Creciente, Decreciente or Estable (exact equality): last four months against the first three."""
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy(F.col("horizonte_meses").desc())
    ranked = forecast.withColumn("_back", F.row_number().over(w))
    agg = ranked.groupBy(*keys).agg(
        (F.sum(F.when(F.col("horizonte_meses") <= 3, F.col(pred))) / 3.0).alias("short"),
        F.avg(F.when(F.col("_back") <= 4, F.col(pred))).alias("long"),
    )
    trend = (
        F.when(F.col("long") > F.col("short"), F.lit("Creciente"))
        .when(F.col("long") < F.col("short"), F.lit("Decreciente"))
        .otherwise(F.lit("Estable"))
    )
    return agg.select(*keys, F.col("short").cast("double"), F.col("long").cast("double"), trend.alias("trend"))


def forecast_table(forecast: DataFrame, pred: str) -> DataFrame:
    """Report rows with a truncated prediction and a ``[low - high]`` label."""
    lo = F.floor(F.col("limite_inferior")).cast("long").cast("string")
    hi = F.floor(F.col("limite_superior")).cast("long").cast("string")
    return forecast.select(
        "mes",
        F.floor(F.col(pred)).cast("long").alias("prediccion"),
        F.concat(F.lit("["), lo, F.lit(" - "), hi, F.lit("]")).alias("intervalo"),
        "nivel_confianza",
        "horizonte_meses",
    )


def model_input_columns(target: str, source: dict[str, Column] | None = None) -> dict[str, Column]:
    """The eight model inputs of ``target``, in model order, as column expressions.

    Lags and their mean enter on a log scale, so a log-link model stays
    bounded when its own predictions are fed back as lags; the year is
    centred so its coefficient is well conditioned.  ``source`` may give an
    expression for any feature instead of the column of that name.
    """
    source = source or {}
    feats = MODEL_FEATURES[target]

    def get(name: str) -> Column:
        return source.get(name, F.col(name)).cast("double")

    cols = {
        "_f_anio": get("anio") - F.lit(2000.0),
        "_f_mes_num": get("mes_num"),
        "_f_mes_sin": get("mes_sin"),
        "_f_mes_cos": get("mes_cos"),
    }
    for c in feats[4:]:
        cols[f"_f_{c}"] = F.log1p(F.greatest(F.lit(0.0), get(c)))
    return cols


def with_model_inputs(df: DataFrame, target: str) -> DataFrame:
    """Add the model inputs of ``target`` to ``df``."""
    return df.withColumns(model_input_columns(target))


def count_model(target: str, model: str = "glm", label: str | None = None) -> Pipeline:
    """Assembler and count regression over the model inputs of ``target``.

    ``glm`` is a Poisson GLM with a log link (light L2); ``gbt`` is a
    gradient-boosted tree ensemble on the same inputs.
    """
    inputs = list(model_input_columns(target))
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    label = label or target
    if model == "gbt":
        reg = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="_pred", maxDepth=5, maxIter=30, stepSize=0.1, seed=42)
    else:
        reg = GeneralizedLinearRegression(
            family="poisson", link="log", featuresCol="_features", labelCol=label,
            predictionCol="_pred", regParam=0.01, maxIter=50,
        )
    return Pipeline(stages=[assembler, reg])


def prediction_column(fitted: PipelineModel, target: str, source: dict[str, Column] | None = None) -> Column | None:
    """A Poisson GLM's prediction exp(intercept + w·x) as a column expression, else None.

    Written from the fitted coefficients, the prediction stays inside
    whole-stage code generation and is cheap to plan in long chains such as
    the recursive forecast.
    """
    last = fitted.stages[-1]
    if not isinstance(last, GeneralizedLinearRegressionModel):
        return None
    eta = F.lit(float(last.intercept))
    for w, expr in zip(last.coefficients.toArray(), model_input_columns(target, source).values()):
        eta = eta + F.lit(float(w)) * expr
    return F.exp(eta)


def predict(fitted: PipelineModel, df: DataFrame, target: str) -> DataFrame:
    """``df`` with the model's prediction in ``_pred``."""
    column = prediction_column(fitted, target)
    if column is not None:
        return df.withColumn("_pred", column)
    return fitted.transform(with_model_inputs(df, target))


def usable(target: str) -> Column:
    """All eight model features of ``target`` are present."""
    cond = F.lit(True)
    for c in MODEL_FEATURES[target]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _bounded(pred: Column, fallback: Column) -> Column:
    """Non-negative finite prediction; a non-finite one falls back to ``fallback``."""
    finite = pred.isNotNull() & ~F.isnan(pred) & (F.abs(pred) < F.lit(float("inf")))
    return F.greatest(F.lit(0.0), F.when(finite, pred).otherwise(fallback.cast("double")))


def fit(train: DataFrame, target: str, model: str = "glm") -> PipelineModel | None:
    """Fit the count model on ``train``; None when there is nothing to learn from."""
    if train.isEmpty():
        return None
    return count_model(target, model).fit(with_model_inputs(train, target))


def backtest(split: DataFrame, target: str, keys: list[str] | None = None, model: str = "glm") -> tuple[DataFrame, PipelineModel | None]:
    """Fit on usable 'train' rows, predict usable 'test' rows one step ahead from true lags."""
    keys = keys or []
    train = split.filter((F.col("split") == "train") & usable(target)).cache()
    test = split.filter((F.col("split") == "test") & usable(target))
    fitted = fit(train, target, model)
    train.unpersist()
    if fitted is None or test.isEmpty():
        spark = split.sparkSession
        empty = spark.createDataFrame([], f"{', '.join(f'{k} string' for k in keys)}{', ' if keys else ''}mes string, real double, pred double")
        return empty, fitted
    scored = predict(fitted, test, target)
    return scored.select(
        *keys,
        F.col("mes_label").alias("mes"),
        F.col(target).cast("double").alias("real"),
        _bounded(F.col("_pred"), F.col(f"{target}_lag1")).alias("pred"),
    ), fitted


def _calendar_literals(month: datetime.date) -> dict[str, Column]:
    angle = 2 * math.pi * month.month / 12
    return {
        "anio": F.lit(month.year),
        "mes_num": F.lit(month.month),
        "mes_sin": F.lit(math.sin(angle)),
        "mes_cos": F.lit(math.cos(angle)),
    }


def _add_months(month: datetime.date, h: int) -> datetime.date:
    idx = month.year * 12 + month.month - 1 + h
    return datetime.date(idx // 12, idx % 12 + 1, 1)


def initial_state(features: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Last three usable target values per key, oldest first, left-padded with their mean.

    A key with no usable month (a series shorter than four months) starts
    from its latest values instead, so every series gets a forecast.
    """
    w = Window.partitionBy(*keys, "_usable").orderBy(F.col("month").desc())
    ranked = (
        features.withColumn("_usable", usable(target))
        .withColumn("_back", F.row_number().over(w))
        .filter(F.col("_back") <= 3)
    )
    value = F.col(target).cast("double")
    parts = [F.max(F.col("_usable").cast("int")).alias("_any")]
    for flag, tag in ((True, "u"), (False, "a")):
        mine = F.col("_usable") == F.lit(flag)
        parts += [F.max(F.when(mine & (F.col("_back") == k), value)).alias(f"_{tag}{k}") for k in (1, 2, 3)]
        parts.append(F.avg(F.when(mine, value)).alias(f"_{tag}mean"))
    agg = ranked.groupBy(*keys).agg(*parts)

    def pick(k: int, pad: bool) -> Column:
        def one(tag: str) -> Column:
            v = F.col(f"_{tag}{k}")
            return F.coalesce(v, F.col(f"_{tag}mean")) if pad else v

        return F.when(F.col("_any") == 1, one("u")).otherwise(one("a"))

    return agg.select(*keys, pick(3, True).alias("v1"), pick(2, True).alias("v2"), pick(1, False).alias("v3"))


def recursive_forecast(
    features: DataFrame,
    fitted: PipelineModel,
    target: str,
    keys: list[str] | None = None,
    horizon: int = 12,
) -> DataFrame:
    """Step ``horizon`` months past the table's last month, feeding predictions back as lags.

    Each step's prediction is floored at 0 and becomes the newest lag,
    unrounded.  The state is one row per series; every step appends its
    prediction as a column ``p<h>`` and shifts the three lag values, so the
    whole recursion is one linear plan over the state, run by a single job,
    and the predictions become one row per horizon at the end.
    Output: keys, ``mes``, ``horizonte_meses`` and ``pred``.
    """
    keys = keys or []
    last_month = features.agg(F.max("month")).first()[0]
    state = cut_lineage(initial_state(features, target, keys))
    carried: list[str] = []
    for h in range(1, horizon + 1):
        month = _add_months(last_month, h)
        lags = {
            f"{target}_lag1": F.col("v3"),
            f"{target}_lag2": F.col("v2"),
            f"{target}_lag3": F.col("v1"),
            f"{target}_ma3": (F.col("v1") + F.col("v2") + F.col("v3")) / 3.0,
        }
        column = prediction_column(fitted, target, {**_calendar_literals(month), **lags})
        if column is None:
            step = state.select("*", *[e.alias(n) for n, e in {**_calendar_literals(month), **lags}.items()])
            state = fitted.transform(with_model_inputs(step, target))
            column = F.col("_pred")
        pred = _bounded(column, F.col("v3"))
        state = state.select(
            *keys, *carried, pred.alias(f"p{h}"),
            F.col("v2").alias("v1"), F.col("v3").alias("v2"), pred.alias("v3"),
        )
        carried.append(f"p{h}")
    final = cut_lineage(state.select(*keys, *carried))
    steps = []
    for h in range(1, horizon + 1):
        month = _add_months(last_month, h)
        steps.append(F.struct(
            F.lit(f"{month:%Y-%m}").alias("mes"), F.lit(h).alias("horizonte_meses"), F.col(f"p{h}").alias("pred")
        ))
    return final.select(*keys, F.explode(F.array(*steps)).alias("_step")).select(*keys, "_step.*")


def _seasonal(series: DataFrame, key: str, level_months: int = 12) -> DataFrame:
    """Add ``level``, the mean of up to ``level_months`` months before each, and ``season``, the calendar month's usual ratio to it over all keys."""
    levels = add_trailing_mean(series.withColumn("mes_num", F.month("month")), "notices", level_months, [key], "level")
    ratio = levels.filter("known and level is not null").groupBy("mes_num").agg(F.try_divide(F.sum("notices"), F.sum("level")).alias("season"))
    return levels.join(F.broadcast(ratio), "mes_num", "left").withColumn("season", F.coalesce("season", F.lit(1.0)))


def held_out_forecast(series: DataFrame, key: str, months: int = 12) -> DataFrame:
    """Forecast the last ``months`` months of every key's series from the months before them, and mark surprises.

    ``series`` has (key, month, notices) without gaps up to one last month.  All
    held-out months are forecast from one origin: the key's mean over the last
    year known, times the calendar month's usual ratio to such a mean, which all
    keys share.  No prediction feeds another, so errors do not build up.  Each
    key's residual scale comes from the same rule applied to the earlier months;
    the later ones are only compared with the bounds.  Keys that begin in the
    held-out months have no forecast.
    """
    last = series.agg(F.max("month")).first()[0]
    origin = F.lit(last and _add_months(last, -months)).cast("date")
    known = F.col("month") <= origin
    starts = series.filter(known).select(key).distinct()
    # Held-out counts are blanked first, so that no figure below can depend on them.
    blank = series.join(starts, key, "left_semi").select(key, "month", known.alias("known"), F.when(known, F.col("notices")).alias("notices"))
    rated = stored(_seasonal(blank, key), "forecast_history")
    level = rated.filter(F.col("month") == F.add_months(origin, 1)).select(key, F.col("level").alias("_level"))
    fits = rated.filter("known and level is not null").select(key, F.col("notices").alias("real"), (F.col("level") * F.col("season")).alias("pred"))
    scale = residual_scale(fits, rated.filter("known"), [key], value="notices").select(key, "scale")
    horizon = F.months_between("month", origin).cast("int").alias("horizonte_meses")
    ahead = rated.filter("not known").select(key, "month", "season", horizon).join(level, key).join(scale, key)
    ahead = add_intervals(ahead.withColumn("pred", F.col("_level") * F.col("season")), "pred")
    real = series.select(key, "month", F.col("notices").alias("real"))
    outside = (F.col("real") < F.col("limite_inferior")) | (F.col("real") > F.col("limite_superior"))
    return ahead.join(real, [key, "month"]).select(
        key, month_label(F.col("month")).alias("mes"), "horizonte_meses", "real", "pred", "limite_inferior", "limite_superior", outside.alias("alert"),
    )


def additive_forecast(counts: DataFrame, keys: list[str], total: Column, months: int = 12) -> DataFrame:
    """Forecast the ``months`` months after the last one for many series at once, so that parts add up to their total.

    ``counts`` has (keys, month, notices) for months with notices, also of the
    series that ``total`` picks, which holds all rows.  A prediction is the
    series' mean over the last year times the calendar month's usual ratio to such
    a mean, taken from the total.  All series share that ratio, so predictions add
    up wherever counts do.  The same rule, applied to earlier months, gives the
    residual scale of every series.
    """
    counts = stored(counts, "series_counts")
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    series = fill_month_gaps(counts, keys, ["notices"], end=F.lit(last).cast("date"))
    ordinal = F.year("month") * 12 + F.month("month")
    known = F.months_between("month", F.lit(first).cast("date"))
    year = Window.partitionBy(*keys).orderBy(ordinal).rangeBetween(-12, -1)
    levels = series.select(*keys, "month", "notices", known.alias("_known"), (F.coalesce(F.sum("notices").over(year), F.lit(0)) / 12).alias("_level"))
    levels = stored(levels, "series_levels")
    whole_year = levels.filter("_known >= 12")
    season = whole_year.filter(total).groupBy(F.month("month").alias("_mes_num")).agg(F.try_divide(F.sum("notices"), F.sum("_level")).alias("_season"))

    def predicted(rows: DataFrame) -> DataFrame:
        factors = rows.withColumn("_mes_num", F.month("month")).join(F.broadcast(season), "_mes_num", "left")
        return factors.withColumn("pred", F.col("_level") * F.coalesce("_season", F.lit(1.0)))

    scale = residual_scale(predicted(whole_year).withColumnRenamed("notices", "real"), levels, keys, value="notices")
    months_known = 1 + F.months_between(F.lit(last).cast("date"), F.lit(first).cast("date"))
    recent = levels.filter(F.col("month") > F.add_months(F.lit(last).cast("date"), -12))
    now = recent.groupBy(*keys).agg((F.sum("notices") / F.least(months_known, F.lit(12.0))).alias("_level"))
    ahead = now.withColumn("horizonte_meses", F.explode(F.sequence(F.lit(1), F.lit(months))))
    ahead = predicted(ahead.withColumn("month", F.add_months(F.lit(last).cast("date"), F.col("horizonte_meses"))))
    scale = scale.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "scale")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    half = half_width(F.col("pred"), F.col("scale"), F.col("horizonte_meses"))
    return ahead.join(scale, same).select(
        *keys, month_label(F.col("month")).alias("mes"), "horizonte_meses", "pred",
        F.greatest(F.lit(0.0), F.col("pred") - half).alias("limite_inferior"), (F.col("pred") + half).alias("limite_superior"),
    )
