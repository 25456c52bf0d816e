"""Stored pages, month partitions, sampled consolidation and export counts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from embargo_spark.operators import filters
from embargo_spark.plans import ingest, reports
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.session import work_path
from embargo_spark.sources import exports, pages
from embargo_spark.sources.notices import read_notices, write_notices
from tests.conftest import data_root


def _dir(scale):
    return os.path.join(data_root(), scale)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_any_page_is_read_from_few_parts(spark):
    view, path = reports.view(spark, _dir("odd")).select(*NOTICE_COLUMNS), work_path(spark, "pages")
    pages.write_pages(view, filters.PAGE_ORDER, path)
    rows = view.count()
    for page in (1, 3, rows // 70 + 1, rows // 70 + 2):
        found = pages.read_page(spark, path, NOTICE_DDL, page, 70)
        assert _bag(found.select("row_number", *NOTICE_COLUMNS)) == _bag(filters.page_rows(view, page, 70))
    assert len({f.split("/")[-2] for f in pages.read_page(spark, path, NOTICE_DDL, 3, 70).inputFiles() if "_part=" in f}) <= 2
    pages.write_pages(view.filter("false"), filters.PAGE_ORDER, path)
    assert pages.read_pages(spark, path, NOTICE_DDL).isEmpty()


def test_a_month_reads_only_its_partition(spark):
    notices, path = spark.read.parquet(os.path.join(_dir("odd"), "notices.parquet")), work_path(spark, "months")
    write_notices(notices, path)
    one = read_notices(spark, path, months=["2023-07"])
    assert _bag(one) == _bag(notices.filter("mes = '2023-07'").select(*NOTICE_COLUMNS)) and one.count()
    assert "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().toString()


def test_consolidation_keeps_a_share_or_a_cap_per_month(spark):
    lines = ingest.lines(spark, _dir("sf0.01"))
    whole = Counter(r["mes"] for r in ingest.consolidate(lines, work_path(spark, "whole")).select("mes").collect())
    for options, size in (({"frac": 0.5}, lambda n: round(n / 2)), ({"frac": 0.5, "n_per_month": 7}, lambda n: min(n, 7))):
        out = work_path(spark, "sampled")
        months = Counter(r["mes"] for r in ingest.consolidate(lines, out, **options).select("mes").collect())
        assert months == +Counter({m: size(n) for m, n in whole.items()})
        kept = spark.read.parquet(f"{out}/file_counts").agg(F.sum("kept"), F.sum("rows")).first()
        assert tuple(kept) == (months.total(), whole.total())


def test_exports_count_what_they_write(spark):
    rows = spark.createDataFrame([(1, 'a "b"\nc'), (2, None)], "n int, t string")
    for export in (exports.export_csv, exports.export_json):
        assert tuple(export(rows, work_path(spark, "export")).first()) == (2, 2)


def test_json_export_reads_its_lines_once(spark):
    rows = spark.createDataFrame([(1, "a\r\nb\rc\nd\u2028e\u0085"), (1, ""), (None, None), (None, None)], "n int, t string")
    for kept, count in ((rows, 4), (rows.filter("n = 2"), 0)):
        path, group = work_path(spark, "export"), f"json export of {count} rows"
        spark.sparkContext.setJobGroup(group, group)
        found = exports.export_json(kept, path)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert tuple(found.first()) == (count, 2)
        assert _bag(spark.read.schema(kept.schema).json(path)) == _bag(kept)
        # One job writes; the count takes one for the lines and one for their sum.
        assert len(jobs) <= 3


def test_no_csv_file_grows_too_large_for_one_reader(spark, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 10)
    path = work_path(spark, "export")
    assert tuple(exports.export_csv(spark.range(95).coalesce(1), path).first()) == (95, 1)
    assert len(spark.read.text(path).inputFiles()) == 10
