"""Worked examples for series windows, error metrics, intervals and confusion reports."""

from __future__ import annotations

import datetime
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from embargo_spark.operators import evaluation, forecast, reports, series
from embargo_spark.operators.cleaning import collapse_rare


def _series(spark, values, start=(2024, 1)):
    rows = []
    y, m = start
    for v in values:
        rows.append((datetime.date(y, m, 1), v, v, Decimal(v)))
        y, m = (y + (m == 12), m % 12 + 1)
    return spark.createDataFrame(rows, "month date, notices bigint, defendants bigint, amount decimal(38,2)")


def test_trailing_means(spark):
    s = _series(spark, [10, 20, 30, 40])
    loose = series.add_trailing_mean(s, "notices", name="m")
    strict = series.add_trailing_mean(s, "notices", name="m", strict=True)
    assert [r.m for r in loose.orderBy("month").collect()] == [None, 10, 15, 20]
    assert [r.m for r in strict.orderBy("month").collect()] == [None, None, None, 20]


def test_gap_fill_and_forward_fill(spark):
    rows = [(datetime.date(2024, 1, 1), 10, 1, Decimal(5)), (datetime.date(2024, 3, 1), 30, 3, Decimal(7))]
    s = spark.createDataFrame(rows, "month date, notices bigint, defendants bigint, amount decimal(38,2)")
    zero = {r.month.month: r.notices for r in series.fill_month_gaps(s, []).collect()}
    ffill = {r.month.month: (r.notices, r.observed) for r in series.forward_fill_months(s).collect()}
    assert zero == {1: 10, 2: 0, 3: 30}
    assert ffill == {1: (10, True), 2: (10, False), 3: (30, True)}


def test_collapse_rare_nine_and_ten(spark):
    rows = [("A",)] * 9 + [("B",)] * 10 + [(None,)] * 3
    df = spark.createDataFrame(rows, "c string")
    got = sorted((r.c or "~") for r in collapse_rare(df, ["c"], 10).collect())
    assert got.count("OTRO") == 9 and got.count("B") == 10 and got.count("~") == 3
    counted = sorted((r.c or "~") for r in collapse_rare(df, ["c"], 10, count_nulls=True).collect())
    assert counted.count("OTRO") == 12


def test_published_backtest_metrics(spark):
    actual = [112774, 99045, 106285, 151312, 156512, 92263, 111420, 149647, 250501]
    predicted = [1857, 1857, 1857, 47459, 68950, 96962, 107235, 96962, 183995]
    df = spark.createDataFrame([("x", float(a), float(p)) for a, p in zip(actual, predicted)], "k string, real double, pred double")
    m = evaluation.error_metrics(df, ["k"]).first()
    assert m.rmse == pytest.approx(80515.14, abs=0.01)
    assert m.mae == pytest.approx(70224.78, abs=0.01)
    assert m.mape == pytest.approx(54.4352, abs=1e-4)
    assert m.r2 == pytest.approx(-2.0303, abs=1e-4)
    assert m.pearson_r == pytest.approx(0.7089, abs=1e-4)
    assert m.grade == "Mejorable"
    scale = evaluation.residual_scale(df, df.select("k", F.col("real").alias("value")), ["k"]).first()
    assert scale.method == "std" and scale.scale == pytest.approx(41191.50, abs=0.01)


def test_metrics_edge_cases(spark):
    df = spark.createDataFrame([("c", 0.0, 1.0), ("c", 0.0, 2.0)], "k string, real double, pred double")
    m = evaluation.error_metrics(df, ["k"]).first()
    assert m.mape is None and m.grade == "Mejorable" and m.r2 == 0.0 and m.pearson_r is None


def test_residual_scale_fallbacks(spark):
    bt = spark.createDataFrame([("mae", 5.0, 3.0), ("mae", 5.0, 3.0), ("hist", 4.0, 4.0)], "k string, real double, pred double")
    hist = spark.createDataFrame([("mae", 1.0), ("hist", 0.0), ("hist", 4.0), ("empty", 2.0)], "k string, value double")
    got = {r.k: (r.scale, r.method) for r in evaluation.residual_scale(bt, hist, ["k"]).collect()}
    assert got == {"mae": (2.0, "mae"), "hist": (2.0, "history"), "empty": (1.0, "history")}


def test_interval_examples(spark):
    df = spark.createDataFrame([(100.0, 4, 1000.0), (1000.0, 1, 100.0), (1000.0, 1, 1000.0), (0.0, 7, 10.0)], "scale double, horizonte_meses int, p double")
    got = [(r.limite_inferior, r.limite_superior, r.nivel_confianza) for r in forecast.add_intervals(df, "p").collect()]
    assert got[:3] == [(608.0, 1392.0, "Media"), (0.0, 600.0, "Alta"), (0.0, 2350.0, "Alta")]
    assert got[3][2] == "Baja" and got[3][1] == round(10 + 1.96 * math.sqrt(7), 2)


def test_confusion_reports_on_a_small_matrix(spark):
    cells = spark.createDataFrame(
        [("m", "A", "A", 0, 0, 9), ("m", "A", "B", 0, 1, 1), ("m", "B", "A", 1, 0, 1), ("m", "B", "B", 1, 1, 9)],
        "modelo string, actual string, predicted string, row int, col int, n bigint",
    )
    report = evaluation.class_report(cells)
    for r in report.collect():
        assert (r.precision, r.recall, round(r.f1, 12), r.soporte) == (0.9, 0.9, 0.9, 10)
    acc = evaluation.model_accuracy(cells).first()
    assert acc.accuracy == 0.9 and acc.grade == "Bueno"
    top = evaluation.top_confusion(cells).first()
    assert (top.row, top.col, top.n) == (0, 1, 1)
    packed = evaluation.pack_matrix(report, cells).first()
    assert json.loads(packed.matriz_confusion) == [[9, 1], [1, 9]] and json.loads(packed.clases_matriz) == ["A", "B"]
    un = evaluation.unpack_matrix(evaluation.pack_matrix(report, cells)).first()
    assert (un.present, un.classes, un.n_rows, un.n_cols, un.total, un.valid) == (True, 2, 2, 2, 20, True)


def test_published_type_matrix(spark):
    matrix = [[320113, 3294, 0, 0], [2531, 116051, 0, 0], [1, 0, 15, 6], [0, 0, 6, 49]]
    names = ["COACTIVO", "JUDICIAL", "PROCESADO", "SIN_PROCESAR"]
    rows = [("t", names[i], names[j], i, j, matrix[i][j]) for i in range(4) for j in range(4)]
    cells = spark.createDataFrame(rows, "modelo string, actual string, predicted string, row int, col int, n bigint")
    acc = evaluation.model_accuracy(cells).first()
    assert acc.total == 442066 and acc.accuracy == pytest.approx(0.9868, abs=1e-4) and acc.grade == "Excelente"
    top = evaluation.top_confusion(cells).first()
    assert (top.actual, top.predicted, top.n) == ("COACTIVO", "JUDICIAL", 3294)
    f1 = {r.clase: round(r.f1, 4) for r in evaluation.class_report(cells).collect()}
    assert f1 == {"COACTIVO": 0.991, "JUDICIAL": 0.9755, "PROCESADO": 0.6977, "SIN_PROCESAR": 0.8909}


def test_amount_quartiles_and_fences(spark):
    view = spark.createDataFrame([(Decimal(v),) for v in [0, 1, 2, 3, 10, -5]], "montoaembargar decimal(20,2)")
    stats = reports.amount_stats(view).first()
    assert (stats.n, stats.q1, stats.median, stats.q3) == (4, 1.75, 2.5, 4.75)
    out = reports.amount_outliers(view).first()
    assert (out.lower, out.upper, out.inliers, out.outliers) == (0.0, 9.25, 3, 1)
    hist = sorted(reports.amount_histogram(view).collect(), key=lambda r: r.bin)
    assert len(hist) == 50 and sum(r.n for r in hist) == 3 and [r.bin for r in hist if r.n] == [1, 26, 50]


def test_empty_inputs(spark):
    schema = "montoaembargar decimal(20,2), estado_embargo string, es_cliente int, mes string, tipo_embargo string"
    empty = spark.createDataFrame([], schema)
    k = reports.kpi_summary(empty).first()
    assert (k.notices, float(k.amount_total), k.amount_mean, k.client_pct, k.notices_per_month) == (0, 0.0, 0.0, 0.0, 0.0)
    s = reports.amount_stats(empty).first()
    assert s.n == 0 and s.median is None and s.stddev is None
    o = reports.amount_outliers(empty).first()
    assert (o.inliers, o.outliers, o.q1) == (0, 0, None)
    assert reports.amount_histogram(empty).count() == 0


def test_exact_quantiles_with_a_dominant_value(spark):
    from embargo_spark.operators.quantiles import exact_quantiles

    values = [5.0] * 3000 + [float(i) for i in range(1, 6001)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    got = exact_quantiles(df, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    ordered = sorted(values)

    def quantile(p):
        pos = p * (len(ordered) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(ordered) - 1)
        return ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)

    assert got == {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}


def test_initial_state_pads_and_falls_back(spark):
    from embargo_spark.operators.forecast import initial_state

    rows = []
    # Key "long": five months, the last two usable (all lags present).
    for i, v in enumerate([1, 2, 3, 4, 5]):
        lags = [None if i - k < 0 else float(i - k + 1) for k in (1, 2, 3)]
        ma = None if i == 0 else 1.0
        rows.append(("long", datetime.date(2024, i + 1, 1), v, *lags, ma))
    # Key "short": one month only, never usable.
    rows.append(("short", datetime.date(2024, 5, 1), 7, None, None, None, None))
    schema = (
        "k string, month date, oficios bigint, oficios_lag1 double, oficios_lag2 double, "
        "oficios_lag3 double, oficios_ma3 double"
    )
    df = spark.createDataFrame(rows, schema)
    for c in ("anio", "mes_num"):
        df = df.withColumn(c, F.lit(1))
    df = df.withColumn("mes_sin", F.lit(0.0)).withColumn("mes_cos", F.lit(1.0))
    got = {r.k: (r.v1, r.v2, r.v3) for r in initial_state(df, "oficios", ["k"]).collect()}
    assert got["long"] == (4.5, 4.0, 5.0)
    assert got["short"] == (7.0, 7.0, 7.0)
