"""The search index, status periods, drift, seasonal factors and streamed defendant counts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from embargo_spark.operators import drift, filters, history, series
from embargo_spark.plans import reports
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL, NOTICE_SCHEMA
from embargo_spark.session import read_table, work_path
from embargo_spark.sources import search_index
from embargo_spark.streaming import defendants
from tests.conftest import data_root


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def index(spark):
    """The report rows of a data folder, and their index in files of 500 rows."""
    view = reports.view(spark, os.path.join(data_root(), "sf0.01")).select(*NOTICE_COLUMNS)
    path = work_path(spark, "test_search_index")
    search_index.write_index(view, filters.SEARCH_COLUMNS, ["identificacion", "nombres"], path, rows_per_file=500)
    return view, path


def test_index_gives_the_rows_of_a_text_search_from_fewer_files(spark, index):
    view, path = index
    files = spark.read.parquet(f"{path}/rows").select("_metadata.file_name").distinct().count()
    some_id = view.filter(F.length("identificacion") > 6).agg(F.max("identificacion")).first()[0]
    for term in (some_id, "QUIÑON", "recaudo fiscal", "%fiscal"):
        found = search_index.search(spark, path, NOTICE_DDL, filters.SEARCH_COLUMNS, [term, term])
        assert _bag(found.drop("term")) == _bag(filters.text_search(view, term))
    assert 0 < len(search_index.files_to_read(spark, path, [some_id])) < files / 4


def test_index_takes_no_short_and_unknown_terms(spark, index):
    view, path = index

    def count(terms):
        return search_index.search(spark, path, NOTICE_DDL, filters.SEARCH_COLUMNS, terms).count()

    assert count([]) == count(["no such text anywhere"]) == 0
    assert count(["ab", "no such text anywhere"]) == view.count()


def _at(month, day=1):
    return datetime.datetime(2024, month, day)


def test_status_periods_do_not_depend_on_the_order_of_files(spark):
    rows = spark.createDataFrame(
        [("7", 1, 1, "CONFIRMADO"), ("7", 2, 1, "Confirmados"), ("7", 3, 1, "ACTIVO"), ("7", 3, 2, "PROCESADO"), ("8", 2, 5, None), ("8", 3, 9, "nan"), (None, 1, 2, "ACTIVO"), ("9", 99, 1, "ACTIVO")],
        "id string, file_id long, line_no int, estado_embargo string",
    )
    files = spark.createDataFrame([(1, _at(1)), (2, _at(3)), (3, _at(6))], "file_id long, received_at timestamp_ntz")
    whole, table = work_path(spark, "test_history"), work_path(spark, "test_history")
    history.merge(rows, files, whole)
    for number in (3, 1, 2, 1, 99):
        history.merge(rows.filter(F.col("file_id") == number), files, table)
    found = history.periods(spark, table)
    names = [r.status for r in found.filter("id = '7'").orderBy("valid_from").collect()]
    assert len(names) == 2 and names[0].startswith("CONFIRMAD") and names[1].startswith("PROCESAD")
    assert _bag(found) == _bag(history.periods(spark, whole)) == Counter({
        ("7", names[0], _at(1), _at(6)): 1, ("7", names[1], _at(6), None): 1, ("8", None, _at(3), None): 1,
    })
    assert _bag(history.statuses_at(found, _at(2))) == Counter({("7", names[0]): 1})
    assert _bag(history.statuses_at(found, _at(6))) == Counter({("7", names[1]): 1, ("8", None): 1})


def test_drift_of_a_changed_mix(spark):
    rows = [("2023-01", "A", 1), ("2023-05", "B", 2), ("2024-01", "A", 2), ("2024-02", "C", 9), ("2024-13", "C", 9)]
    report = spark.createDataFrame(rows, "mes string, kind string, amount int")
    assert _bag(drift.input_drift(report, ["kind"], "amount")) == Counter({
        ("2024-01", "kind", 1, 0.5, 0): 1, ("2024-02", "kind", 1, 1.0, 1): 1,
        ("2024-01", "amount", 1, 0.5, None): 1, ("2024-02", "amount", 1, 1.0, None): 1,
    })
    assert drift.input_drift(report.filter("mes < '2024'"), ["kind"], "amount").isEmpty()


def test_drift_reads_the_report_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("2023-01", "A", 1), ("2023-01", "A", 1), ("2023-02", None, None), (None, "B", 2), ("", "B", 2), ("2024-01", None, 1), ("2024-01", "A", None)]
    schema = "mes string, kind string, amount int"
    found = drift.input_drift(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), ["kind"], "amount")
    # A missing category counts as unseen, a missing amount as the smallest one.
    assert {(r.mes, r.column, r.notices, round(r.drift, 9), r.unseen) for r in found.collect()} == {
        ("2024-01", "kind", 2, 0.5, 1), ("2024-01", "amount", 2, round(1 / 6, 9), None),
    }
    assert read.value == len(rows)


def test_running_counts_are_made_before_totals_are_joined(spark):
    rows = spark.createDataFrame([(None, 1), (None, None), (None, 3), ("2024-01", 1), ("2024-01", 1), ("2024-02", 4)], "period string, amount int")
    found = drift.distribution_drift(rows, "amount")
    assert {(r.mes, r.notices, round(r.drift, 9)) for r in found.collect()} == {("2024-01", 2, round(1 / 3, 9)), ("2024-02", 1, 1.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The sort of all distinct amounts then carries the counts only.
    assert plan.index("Join") < plan.index("Window")


def test_seasonal_factors_of_plain_series(spark):
    months = [datetime.date(2021 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = [("flat", m, 5) for m in months] + [("june", m, 24 if m.month == 6 else 0) for m in months] + [("short", m, 3) for m in months[:20]]
    found = series.seasonal_factors(spark.createDataFrame(rows, "city string, month date, notices long"), "city").collect()
    assert {(r.city, r.mes_num): round(r.factor, 9) for r in found} == {
        **{("flat", m): 1.0 for m in range(1, 13)}, **{("june", m): 12.0 if m == 6 else 0.0 for m in range(1, 13)},
    }


def _notice(month, defendant, bank="SANTANDER"):
    row = dict.fromkeys(NOTICE_COLUMNS)
    row.update(identificacion=defendant, montoaembargar=Decimal(1), es_cliente=0, entidad_bancaria=bank, fecha_banco=month)
    return tuple(row[c] for c in NOTICE_COLUMNS)


def test_streamed_defendants_count_once_in_a_year_also_when_late(spark):
    landing, state = work_path(spark, "test_landing"), work_path(spark, "test_defendants")

    def land(name, rows):
        spark.createDataFrame(rows, NOTICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        return {(r[0], f"{r[1]:%Y-%m}"): r[2] for r in defendants.run(spark, f"{landing}/*", state).collect()}

    old = datetime.datetime(2023, 1, 9)
    assert land("1", [_notice(_at(1), "A"), _notice(_at(3), "B"), _notice(_at(3), None), _notice(None, "X")]) == {("SANTANDER", "2024-01"): 1, ("SANTANDER", "2024-03"): 2}
    late = [_notice(_at(1), "C", " santander"), _notice(_at(1), "A"), _notice(old, "D"), _notice(_at(2), None, None)]
    want = {("SANTANDER", "2023-01"): 1, ("SANTANDER", "2024-01"): 2, ("SANTANDER", "2024-03"): 3, (None, "2024-02"): 0}
    assert land("2", late) == want
    longer = defendants.distinct_defendants(defendants.monthly_sketches(spark, state), 15)
    assert {r[2] for r in longer.filter("month = '2024-03-01'").collect()} == {4}


def test_streamed_defendants_are_within_five_percent(spark):
    landing, state = work_path(spark, "test_landing"), work_path(spark, "test_defendants")
    notices = read_table(spark, os.path.join(data_root(), "sf0.1"), "notices")
    notices.write.parquet(f"{landing}/1")
    got = defendants.run(spark, f"{landing}/*", state, months=1)
    exact = series.monthly_rollup(notices, {"bank": F.upper(F.trim("entidad_bancaria"))}).select("bank", "month", "defendants")
    both = exact.alias("e").join(got.alias("g"), F.col("e.bank").eqNullSafe(F.col("g.bank")) & (F.col("e.month") == F.col("g.month")))
    assert both.filter(F.abs(F.col("defendants_1m") - F.col("defendants")) > 0.05 * F.col("defendants")).isEmpty()
    assert both.count() == got.count()
