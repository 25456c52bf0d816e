"""Merged deliveries, rows set aside, filled types and monthly alerts against plain versions and their laws."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_type
from embargo_spark.operators import forecast, missing_types, series, validation
from embargo_spark.operators.cleaning import normalize_categories, typed_fields
from embargo_spark.plans import classification, forecasts, ingest
from embargo_spark.session import work_path
from embargo_spark.sources import extracts
from tests.conftest import data_root


def _dir(scale):
    return os.path.join(data_root(), scale)


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_notices_equal_a_plain_merge(spark, scale):
    lines, files = ingest.lines(spark, _dir(scale)), ingest.files(spark, _dir(scale))
    typed = typed_fields(extracts.parse_rows(lines), keep=["file_id", "line_no"]).collect()
    arrived = {r.file_id: r.received_at for r in files.collect()}
    latest = {}
    for row in sorted(typed, key=lambda r: (r.file_id not in arrived, arrived.get(r.file_id) or 0, r.file_id, r.line_no)):
        latest[row.id if row.id is not None else (row.file_id, row.line_no)] = tuple(row)[2:]
    assert _bag(ingest.merge_extracts(lines, files, work_path(spark, "merged"))) == Counter(latest.values())


def test_merging_in_any_order_and_again_gives_the_same_table(spark):
    lines, files = ingest.lines(spark, _dir("sf0.01")), ingest.files(spark, _dir("sf0.01"))
    whole = _bag(ingest.merge_extracts(lines, files, work_path(spark, "merged")))
    numbers = sorted(r.file_id for r in files.collect())
    table = work_path(spark, "merged")
    for number in [*reversed(numbers), numbers[0]]:
        merged = ingest.merge_extracts(lines.filter(F.col("file_id") == number), files, table)
    assert _bag(merged) == whole
    assert spark.read.parquet(f"{table}/versions").count() <= len(numbers)


def test_every_row_is_accepted_or_set_aside(spark):
    lines = ingest.lines(spark, _dir("odd"))
    accepted, aside = validation.split_rows(lines, work_path(spark, "checked"))
    rows = extracts.parse_rows(lines, keep=["raw"]).collect()
    assert accepted.count() + aside.count() == len(rows)
    date = re.compile(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?")
    good = {
        "fecha_banco": date.fullmatch, "fecha_oficio": date.fullmatch, "montoaembargar": re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.I).fullmatch,
        "mes": re.compile(r"\d{4}-(0[1-9]|1[0-2])").fullmatch, "entidad_bancaria": lambda v: v.upper() in ("FALABELLA", "COLPATRIA", "COOPCENTRAL", "SANTANDER"),
    }
    want = Counter()
    for r in rows:
        bad = [c for c, ok in good.items() if r[c].strip().upper() not in ("", "NAN", "NONE", "NULL") and not ok(r[c].strip())]
        want[r.file_id, r.line_no, tuple(bad), bytes(r.raw)] += bool(bad)
    assert Counter((r.file_id, r.line_no, tuple(r.faults), bytes(r.raw)) for r in aside.collect()) == +want


def test_faults_are_named_in_order(spark):
    # Made-up row: an unreadable amount and a malformed month.
    fields = [""] * 23
    fields[12], fields[15], fields[16] = "N/D", "2023-7", " santander "
    lines = spark.createDataFrame([(1, 2, bytearray(",".join(fields).encode()))], "file_id long, line_no int, raw binary")
    assert validation.split_rows(lines, work_path(spark, "checked"))[1].first().faults == ["montoaembargar", "mes"]


def test_missing_types_follow_the_sender_also_from_a_stored_model(spark):
    notices = normalize_categories(spark.read.parquet(os.path.join(_dir("sf0.01"), "notices.parquet")))
    filled = classification.predict_missing_types(spark, _dir("sf0.01"))
    bare = notices.filter(canonical_type(F.col("tipo_embargo")).isNull()).select("id", "entidad_remitente")
    assert _bag(filled.select("id", "entidad_remitente")) == _bag(bare)
    usual = notices.withColumn("t", canonical_type(F.col("tipo_embargo"))).filter("t is not null")
    usual = usual.groupBy("entidad_remitente").agg(F.mode("t").alias("usual"), F.count("*").alias("n")).filter("n >= 100")
    agree = filled.join(usual, "entidad_remitente").agg(F.avg((F.col("tipo") == F.col("usual")).cast("int"))).first()[0]
    assert agree >= 0.85
    model, path = missing_types.fit(notices), work_path(spark, "type_model")
    model.save(path)
    again = missing_types.TypeModel.load(spark, path)
    assert _bag(missing_types.fill(again, notices)) == _bag(missing_types.fill(model, notices))
    # A sender that training never saw still gets an answer.
    unseen = notices.limit(1).withColumns({"entidad_remitente": F.lit("NEW OFFICE"), "tipo_embargo": F.lit(None).cast("string")})
    assert 0.5 <= missing_types.fill(again, unseen).first().probability <= 1


def test_no_types_are_filled_from_one_type(spark):
    notices = normalize_categories(spark.read.parquet(os.path.join(_dir("sf0.001"), "notices.parquet")))
    assert missing_types.fit(notices.withColumn("tipo_embargo", F.lit("JUDICIAL"))) is None


def test_atypical_months_skip_changes_on_a_fence(spark):
    # Changes 0, 1, 2, 3, 20 have the fences -2 and 6; a change is three times a month less the three before.
    values, changes = [3, 3, 3], []
    for change in (0, 3, 6, 9, 60):
        values.append((change + sum(values[-3:])) // 3)
        changes.append(3 * values[-1] - sum(values[-4:-1]))
    rows = [("a", m, v) for m, v in enumerate(values, 1)]
    monthly = spark.createDataFrame(rows, "k string, m int, notices long").selectExpr("k", "make_date(2023, m, 1) AS month", "notices")
    found = series.atypical_months(monthly, "k").collect()
    assert [(r.mes, r.change) for r in found] == [("2023-08", changes[-1])]
    level = monthly.withColumn("notices", F.lit(5).cast("long"))
    assert series.atypical_months(level, "k").isEmpty()


def test_held_out_counts_change_only_what_they_are_compared_with(spark):
    found = forecasts.forecast_alerts(spark, _dir("sf0.01")).collect()
    assert all(0 <= r.limite_inferior <= r.pred <= r.limite_superior for r in found)
    assert all(r.alert == (r.real < r.limite_inferior or r.real > r.limite_superior) for r in found)
    assert 0.5 < sum(r.pred for r in found) / sum(r.real for r in found) < 2
    monthly = series.labelled_series(normalize_categories(spark.read.parquet(os.path.join(_dir("sf0.01"), "notices.parquet"))).dropna(subset=["ciudad"]), "ciudad")
    last = monthly.agg(F.max("month")).first()[0]
    late = F.col("month") > F.add_months(F.lit(last), -12)
    changed = monthly.withColumn("notices", F.when(late, F.col("notices") * 7 + 1).otherwise(F.col("notices")))
    keep = ["ciudad", "mes", "horizonte_meses", "pred", "limite_inferior", "limite_superior"]
    one, other = (forecast.held_out_forecast(m, "ciudad") for m in (monthly, changed))
    assert _bag(one.select(keep)) == _bag(other.select(keep))
    assert forecast.held_out_forecast(monthly.filter("false"), "ciudad").isEmpty()
