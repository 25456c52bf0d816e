"""Streaming jobs over landing folders built here: late rows, restarts, equality with batch."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

from embargo_spark.operators import series
from embargo_spark.plans import ingest
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_SCHEMA
from embargo_spark.session import work_path
from embargo_spark.streaming import consolidate, rollup
from tests.conftest import data_root


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _notice(i, month, defendant):
    # Field values are made up for the test.
    row = {c: None for c in NOTICE_COLUMNS}
    row.update(
        id=str(i), identificacion=defendant, montoaembargar=Decimal("10.00"), es_cliente=0,
        fecha_banco=datetime.datetime(2024, month, 3), mes=f"2024-{month:02d}",
    )
    return tuple(row[c] for c in NOTICE_COLUMNS)


def test_rollup_stream_takes_late_rows_and_restarts(spark):
    landing, state = work_path(spark, "test_landing"), work_path(spark, "test_rollup_state")
    first = [_notice(1, 1, "A"), _notice(2, 3, "B"), _notice(3, 3, "B")]
    late = [_notice(4, 1, "C"), _notice(5, 1, "A"), _notice(6, 2, None)]
    spark.createDataFrame(first, NOTICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/000001")
    got = {r.month.month: (r.notices, r.defendants) for r in rollup.run(spark, f"{landing}/*", state).collect()}
    assert got == {1: (1, 1), 3: (2, 1)}
    spark.createDataFrame(late, NOTICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/000002")
    got = {r.month.month: (r.notices, r.defendants) for r in rollup.run(spark, f"{landing}/*", state).collect()}
    assert got == {1: (3, 2), 2: (1, 0), 3: (2, 1)}
    again = _bag(rollup.run(spark, f"{landing}/*", state))
    batch = _bag(series.monthly_rollup(spark.createDataFrame(first + late, NOTICE_SCHEMA)))
    assert again == batch


def test_consolidation_stream_equals_batch(spark):
    data = os.path.join(data_root(), "sf0.01")
    lines = ingest.lines(spark, data)
    landing, state = work_path(spark, "test_extract_landing"), work_path(spark, "test_consolidate_state")
    for i, row in enumerate(ingest.files(spark, data).orderBy("received_at", "file_id").collect()):
        part = lines.filter(lines.file_id == row.file_id).select("file_id", "line_no", "raw")
        part.coalesce(1).write.parquet(f"{landing}/{i:06d}")
    streamed = _bag(consolidate.run(spark, f"{landing}/*", state))
    restarted = _bag(consolidate.run(spark, f"{landing}/*", state))
    batch = _bag(ingest.consolidate(lines, work_path(spark, "test_consolidate_batch")))
    assert streamed == batch == restarted
