"""Laws that hold on any input: idempotent cleaning, shares summing to one,
results independent of how rows are partitioned."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from embargo_spark.operators import cleaning, reports, series
from embargo_spark.plans.series import sender_key
from tests.conftest import data_root


def _notices(spark, scale="odd"):
    return spark.read.parquet(os.path.join(data_root(), scale, "notices.parquet"))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_normalisation_is_idempotent(spark):
    once = cleaning.normalize_categories(_notices(spark))
    assert _bag(cleaning.normalize_categories(once)) == _bag(once)


@pytest.mark.parametrize("report,group", [
    (reports.type_distribution, None),
    (reports.client_distribution, None),
    (reports.monthly_type_share, "mes"),
])
def test_shares_sum_to_one(spark, report, group):
    rows = report(cleaning.report_view(_notices(spark))).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[r[group] if group else None] += r.share
    assert totals and all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_sender_rollup_does_not_depend_on_partitioning(spark):
    notices = _notices(spark, "sf0.01")
    spread = [
        notices.coalesce(1),
        notices.repartition(11),
        notices.repartition(5, F.col("entidad_remitente")),
    ]
    results = [_bag(series.monthly_rollup(df, sender_key())) for df in spread]
    assert results[0] == results[1] == results[2]


def test_facet_positions_are_consecutive(spark):
    rows = reports.facet_options(cleaning.report_view(_notices(spark))).collect()
    by_facet = defaultdict(list)
    for r in rows:
        by_facet[r.facet].append(r.position)
    assert set(by_facet) == {"bank", "city", "status", "type", "document", "month"}
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_facet.values())
