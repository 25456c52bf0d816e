"""Laws of the fitted jobs with many classes or series, on the smallest tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from embargo_spark.operators import forecast
from embargo_spark.plans import classification, cleaning, forecasts, series, storage


@pytest.mark.parametrize(
    ("job", "key", "pred"),
    [
        (forecasts.demandados_forecast, None, "pred_demandados"),
        (forecasts.keyed_city_forecast, "city", "pred_oficios"),
        (forecasts.keyed_sender_forecast, "sender", "pred_oficios"),
    ],
    ids=["defendants", "city", "sender"],
)
def test_every_series_gets_twelve_consecutive_months(spark, sf0001, job, key, pred):
    by_key = defaultdict(list)
    for r in job(spark, sf0001).collect():
        by_key[r[key] if key else None].append(r)
    assert by_key
    for rows in by_key.values():
        rows.sort(key=lambda r: r["horizonte_meses"])
        assert [r["horizonte_meses"] for r in rows] == list(range(1, 13))
        months = [int(r["mes"][:4]) * 12 + int(r["mes"][5:]) for r in rows]
        assert months == list(range(months[0], months[0] + 12))
        assert all(0 <= r["limite_inferior"] <= r[pred] + 0.01 and r[pred] <= r["limite_superior"] + 0.01 for r in rows)
        assert [r["nivel_confianza"] for r in rows] == ["Alta"] * 3 + ["Media"] * 3 + ["Baja"] * 6


@pytest.mark.parametrize(
    ("job", "model"), [(classification.classify_city, "Ciudad"), (classification.classify_sender, None)], ids=["city", "sender"]
)
def test_reports_cover_a_fifth_of_the_rows(spark, sf0001, job, model):
    report = job(spark, sf0001).collect()
    assert len({r["clase"] for r in report}) == len(report) > 1
    assert len({r["modelo"] for r in report}) == 1 and model in (None, report[0]["modelo"])
    assert abs(sum(r["soporte"] for r in report) - 0.2 * cleaning.model_view(spark, sf0001).count()) <= 1
    for r in report:
        assert all(0 <= r[c] <= 1 for c in ("precision", "recall", "f1"))
        total = r["precision"] + r["recall"]
        assert r["f1"] == pytest.approx(2 * r["precision"] * r["recall"] / total if total else 0, abs=1e-3)


def test_defendant_backtest_scores_the_last_year_of_true_counts(spark, sf0001):
    table = {r["mes_label"]: r["demandados"] for r in series.monthly_feature_table(spark, sf0001).collect()}
    rows = forecasts.demandados_backtest(spark, sf0001).collect()
    assert rows and {r["mes"][:4] for r in rows} == {max(table)[:4]}
    assert all(r["real_demandados"] == table[r["mes"]] and r["pred_demandados"] >= 0 for r in rows)


def test_result_tables_of_every_bank(spark, sf0001):
    rows = storage.train_and_predict(spark, sf0001, horizon=2, key=series.bank_key()).collect()
    true = {(r["bank"], f"{r['month']:%Y-%m}"): r for r in series.monthly_rollup_by_bank(spark, sf0001).collect()}
    for target, count in (("oficios", "notices"), ("demandados", "defendants")):
        ahead = [r for r in rows if r["tabla"] == f"predicciones_{target}_futuro"]
        assert {r["bank"] for r in ahead} == {b for b, _ in true} and len(ahead) == 2 * len({b for b, _ in true})
        tested = [r for r in rows if r["tabla"] == f"predicciones_{target}_validacion"]
        assert tested and all(r["real"] == (true[r["bank"], r["mes"]][count] if (r["bank"], r["mes"]) in true else 0) for r in tested)
    assert all(r["bank"] is None for r in rows if r["tabla"] == "resultados_clasificaciones")


def test_plan_adds_up(spark, sf0001):
    totals = defaultdict(float)
    for r in forecasts.volume_plan(spark, sf0001).collect():
        assert 0 <= r["limite_inferior"] <= r["pred_oficios"] <= r["limite_superior"]
        totals[r["mes"], r["level"]] += r["pred_oficios"]
    assert len(totals) == 48
    assert all(n == pytest.approx(totals[mes, "total"], rel=1e-6) for (mes, _), n in totals.items())


@pytest.mark.parametrize("n_months", [3, 30])
def test_steady_series_stay_steady(spark, n_months):
    # The series are made up.
    months = [datetime.date(2021 + m // 12, m % 12 + 1, 1) for m in range(n_months)]
    parts = {"a": 6, "b": 2, "total": 8}
    counts = spark.createDataFrame([(k, m, n) for k, n in parts.items() for m in months], "name string, month date, notices long")
    plan = forecast.additive_forecast(counts, ["name"], F.col("name") == "total").collect()
    assert len(plan) == 36
    assert all(r["pred"] == pytest.approx(parts[r["name"]]) for r in plan)


def _made_up_notices(spark):
    """Rows to learn from, with amounts that hardly ever repeat; the label is the amount's half."""
    rows = spark.range(4000).select(
        (F.col("id") * 7919 % 4001).cast("double").alias("amount"), (F.col("id") % 3).cast("double").alias("kind"), (F.col("id") % 5 == 0).alias("is_test")
    )
    return rows.withColumn("label", (F.col("amount") > 2000).cast("int"))


def test_split_reads_its_rows_from_divisible_files(spark, sf0001, capsys):
    for job in (classification.stratified_split, classification.balance_weights):
        job(spark, sf0001).explain()
        plan = capsys.readouterr().out
        assert "FileScan parquet" in plan and "ExistingRDD" not in plan
