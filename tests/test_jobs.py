"""Whole jobs on the stored tables: round trips, restartable ingest, filter laws, model invariants."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embargo_spark.operators import filters
from embargo_spark.plans import classification, forecasts, ingest, reports, storage
from embargo_spark.schema import NOTICE_COLUMNS
from embargo_spark.session import work_path
from embargo_spark.sources import extracts
from embargo_spark.sources.results import RESULT_SCHEMAS
from tests.conftest import data_root


def _dir(scale):
    return os.path.join(data_root(), scale)


def _bag(df):
    return Counter(tuple(r) for r in df.select(*NOTICE_COLUMNS).collect())


def test_store_notices_round_trip(spark):
    back = storage.store_notices(spark, _dir("odd"))
    original = spark.read.parquet(os.path.join(_dir("odd"), "notices.parquet"))
    assert back.dtypes == original.select(*NOTICE_COLUMNS).dtypes
    assert _bag(back) == _bag(original)


def test_csv_and_json_exports(spark):
    csv_counts = storage.export_notices_csv(spark, _dir("sf0.001")).first()
    json_counts = storage.export_notices_json(spark, _dir("sf0.001")).first()
    expected = reports.view(spark, _dir("sf0.001")).count()
    assert (csv_counts.rows, csv_counts.columns) == (expected, 23)
    assert (json_counts.rows, json_counts.columns) == (expected, 23)


def test_incremental_consolidation_resumes_to_the_full_table(spark):
    lines, files = ingest.lines(spark, _dir("sf0.01")), ingest.files(spark, _dir("sf0.01"))
    full = _bag(ingest.consolidate(lines, work_path(spark, "test_full")))
    state = work_path(spark, "test_incremental")
    partial = _bag(ingest.consolidate_incremental_into(lines, files, state, batch_files=1, max_batches=1))
    resumed = _bag(ingest.consolidate_incremental_into(lines, files, state, batch_files=1))
    again = _bag(ingest.consolidate_incremental_into(lines, files, state, batch_files=1))
    assert 0 < sum(partial.values()) < sum(full.values())
    assert resumed == full
    assert again == full


def test_consolidation_fails_without_data_rows(spark):
    header_only = spark.createDataFrame([(1, 1, bytearray(b"ID,CIUDAD"))], "file_id bigint, line_no int, raw binary")
    with pytest.raises(ValueError):
        ingest.consolidate(header_only, work_path(spark, "test_empty"))


def test_facet_filter_laws(spark):
    view = reports.view(spark, _dir("sf0.01"))
    assert filters.facet_filter(view).count() == view.count()
    narrow = filters.facet_filter(view, banks=["COLPATRIA"], statuses=["SIN_CONFIRMAR"]).count()
    wider = filters.facet_filter(view, banks=["COLPATRIA", "FALABELLA"], statuses=["SIN_CONFIRMAR", "CONFIRMADO"]).count()
    assert 0 < narrow <= wider
    assert filters.facet_filter(view, statuses=["ACTIVO"]).count() == 0


def test_text_search_laws(spark):
    view = reports.view(spark, _dir("sf0.01"))
    assert filters.text_search(view, "ab").count() == view.count()
    assert filters.text_search(view, "QUIÑON").count() == filters.text_search(view, "quiñon").count() > 0
    assert filters.text_search(view, "a.c").count() == 0


def test_page_rows_numbering(spark):
    page = reports.page_rows(spark, _dir("sf0.01")).collect()
    assert [r.row_number for r in page] == list(range(201, 301)) or sorted(r.row_number for r in page) == list(range(201, 301))


def test_forecast_invariants(spark):
    bt = forecasts.oficios_backtest(spark, _dir("sf0.001")).collect()
    assert all(r.pred_oficios >= 0 for r in bt)
    fc = forecasts.oficios_forecast(spark, _dir("sf0.001")).orderBy("horizonte_meses").collect()
    if bt:
        assert [r.horizonte_meses for r in fc] == list(range(1, 13))
        assert all(0 <= r.limite_inferior <= r.pred_oficios <= r.limite_superior for r in fc)
        months = [r.mes for r in fc]
        assert months == sorted(months) and len(set(months)) == 12


def test_keyed_forecast_invariants(spark):
    fc = forecasts.keyed_notice_forecast(spark, _dir("sf0.001"))
    per_key = Counter(r.bank for r in fc.collect())
    assert per_key and set(per_key.values()) == {12}
    assert fc.filter(~((F.col("limite_inferior") >= 0) & (F.col("limite_inferior") <= F.col("pred_oficios")) & (F.col("pred_oficios") <= F.col("limite_superior")))).count() == 0


def test_type_classifier_learns_the_sender_signal(spark):
    data = _dir("sf0.01")
    report = classification.classify_type(spark, data).collect()
    support = sum(r.soporte for r in report)
    rows = classification.keep_supported_classes(spark, data).filter("target = 'tipo_embargo' AND kept").agg(F.sum("n")).first()[0]
    assert abs(support - 0.2 * rows) <= len(report)
    assert all(0 <= v <= 1 for r in report for v in (r.precision, r.recall, r.f1))
    correct = sum(r.recall * r.soporte for r in report)
    assert correct / support >= 0.85


def test_classification_results_matrices_agree(spark):
    table = classification.classification_results(spark, _dir("sf0.001")).collect()
    by_model = {}
    for r in table:
        by_model.setdefault(r.modelo, []).append(r)
    assert set(by_model) >= {"Tipo Embargo", "Cliente"}
    for model, rows in by_model.items():
        matrix = json.loads(rows[0].matriz_confusion)
        names = json.loads(rows[0].clases_matriz)
        for r in rows:
            i = names.index(r.clase)
            assert sum(matrix[i]) == r.soporte
        assert sum(map(sum, matrix)) == sum(r.soporte for r in rows)
    assert [json.loads(r.clases_matriz) for r in by_model["Cliente"]][0] == ["NO_CLIENTE", "CLIENTE"]


def test_result_tables_round_trip(spark):
    got = {r.name: (r.columns, r.rows) for r in storage.store_result_tables(spark, _dir("sf0.001")).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "predicciones_oficios_validacion": 3, "predicciones_demandados_validacion": 3,
        "predicciones_oficios_futuro": 6, "predicciones_demandados_futuro": 6, "resultados_clasificaciones": 8,
    }
    assert got["predicciones_oficios_futuro"][1] == 12


def test_boosted_tree_forecast_path(spark):
    sp, bt, fitted = forecasts.fitted_backtest(spark, _dir("sf0.001"), "oficios", model="gbt")
    rows = bt.collect()
    assert rows and all(r.pred >= 0 for r in rows)
    fc = forecasts.model_forecast(sp, bt, "oficios", model="gbt").orderBy("horizonte_meses").collect()
    assert [r.horizonte_meses for r in fc] == list(range(1, 13))
    assert all(0 <= r.limite_inferior <= r.pred_oficios <= r.limite_superior for r in fc)


def test_keyed_backtest_metrics(spark):
    from embargo_spark.plans import series as series_jobs

    data = _dir("sf0.01")
    metrics = {r.bank: r for r in forecasts.keyed_backtest_metrics(spark, data).collect()}
    naive = {r.bank: r.n for r in series_jobs.keyed_error_metrics(spark, data).collect()}
    # The fitted model needs three lags, the previous-month predictor one.
    assert metrics and set(metrics) <= set(naive)
    for bank, m in metrics.items():
        assert 0 < m.n <= naive[bank]
        assert m.rmse >= m.mae >= 0 and m.grade in {"Excelente", "Aceptable", "Mejorable"}


def test_consolidating_twice_leaves_one_copy_and_counts_each_file(spark):
    lines, files = ingest.lines(spark, _dir("sf0.001")), ingest.files(spark, _dir("sf0.001"))
    out = work_path(spark, "test_twice")
    first = _bag(ingest.consolidate(lines, out))
    assert _bag(ingest.consolidate(lines, out)) == first
    counts = spark.read.parquet(f"{out}/file_counts").select("file_id", "rows", "padded", "folded")
    audit = extracts.ingest_audit(files, lines).filter("rows > 0").select("file_id", "rows", "padded", "folded")
    assert sorted(counts.collect()) == sorted(audit.collect())


def test_rows_of_an_interrupted_batch_do_not_count(spark):
    lines, files = ingest.lines(spark, _dir("sf0.01")), ingest.files(spark, _dir("sf0.01"))
    full = _bag(ingest.consolidate(lines, work_path(spark, "test_full")))
    state = work_path(spark, "test_interrupted")
    ingest.consolidate_incremental_into(lines, files, state, batch_files=1, max_batches=1)
    # Made up for the test: a batch that wrote its rows but not its ledger entry.
    rows = spark.read.parquet(f"{state}/rows")
    rows.withColumn("batch_key", F.lit("stopped")).write.mode("append").partitionBy("batch_key").parquet(f"{state}/rows")
    assert _bag(ingest.consolidate_incremental_into(lines, files, state)) == full


def test_one_job_fits_all_result_tables(spark):
    rows = storage.train_and_predict(spark, _dir("sf0.001"), horizon=3).collect()
    by_table = {name: [r for r in rows if r["tabla"] == name] for name in RESULT_SCHEMAS}
    assert all(by_table.values())
    for target in ("oficios", "demandados"):
        future = by_table[f"predicciones_{target}_futuro"]
        assert sorted(r["horizonte_meses"] for r in future) == [1, 2, 3]
        assert all(0 <= r["limite_inferior"] <= r["pred"] <= r["limite_superior"] for r in future)
    for r in by_table["resultados_clasificaciones"]:
        matrix, classes = json.loads(r["matriz_confusion"]), json.loads(r["clases_matriz"])
        assert sum(matrix[classes.index(r["clase"])]) == r["soporte"]
