"""Jobs without a SQL statement, checked against brute force or their stated error bounds."""

from __future__ import annotations

import csv
import datetime
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from embargo_spark.plans import classification, ingest, reports, series, storage
from embargo_spark.schema import NOTICE_COLUMNS
from tests.conftest import data_root

TRUTHY = {"1", "SI", "SÍ", "SI_ES_CLIENTE", "CLIENTE", "TRUE", "Y", "YES"}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _amount(text):
    t = (text or "").strip()
    if not NUMBER.match(t):
        return Decimal("0.00")
    try:
        return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")


def _date(text):
    """Two-digit ISO date, optionally with a time of up to six digits after the point."""
    t = (text or "").strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?", t):
        return None
    try:
        return datetime.datetime.strptime(t, "%Y-%m-%d" + " %H:%M:%S" * (" " in t) + ".%f" * ("." in t))
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_fields_match_python(spark, scale):
    data = os.path.join(data_root(), scale)
    amounts = {(r.file_id, r.line_no): (r.amount_text, r.amount) for r in ingest.coerce_amount(spark, data).collect()}
    flags = {(r.file_id, r.line_no): (r.flag_text, r.es_cliente) for r in ingest.client_flag(spark, data).collect()}
    dates = {(r.file_id, r.line_no): (r.fecha_banco, r.fecha_oficio) for r in ingest.parse_dates(spark, data).collect()}
    raw = {(r.file_id, r.line_no): (r.fecha_banco, r.fecha_oficio) for r in ingest.parse_extract_rows(spark, data).collect()}
    assert all(amount == _amount(text) for text, amount in amounts.values())
    assert all(flag == (1 if (text or "").strip().upper() in TRUTHY else 0) for text, flag in flags.values())
    assert all(dates[k] == (_date(b), _date(o)) for k, (b, o) in raw.items())


def test_ingest_audit_matches_python(spark):
    data = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(data, "extract_lines.parquet")).collect()
    want = {}
    for r in lines:
        raw = bytes(r.raw)
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        text = text[:-1] if text.endswith("\r") else text
        c = want.setdefault(r.file_id, [0, 0, 0, 0])
        c[0] += 1
        if r.line_no > 1 and text:
            n = len(next(csv.reader([text])))
            c[1] += 1
            c[2] += n < 23
            c[3] += n > 23
    got = {r.file_id: [r.lines, r.rows, r.padded, r.folded] for r in ingest.extract_ingest_audit(spark, data).collect() if r.lines}
    assert got == want


def test_distinct_defendants_estimate_within_five_percent(spark):
    data = os.path.join(data_root(), "sf0.01")
    exact = {r.month: (r.notices, r.defendants) for r in series.monthly_rollup(spark, data).collect()}
    for r in series.distinct_defendants_approx(spark, data).collect():
        notices, defendants = exact[r.month]
        assert r.notices == notices
        assert abs(r.defendants_approx - defendants) <= 0.05 * defendants + 1e-9


def test_approximate_quartiles_within_rank_error(spark):
    data = os.path.join(data_root(), "sf0.01")
    values = sorted(float(r.montoaembargar) for r in reports.view(spark, data).filter("montoaembargar > 0").collect())
    n = len(values)
    got = reports.amount_stats_approx(spark, data).first()
    assert (got.n, got.min, got.max) == (n, values[0], values[-1])
    for p, q in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
        assert q in values
        lo = values.index(q)
        hi = n - 1 - values[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_balance_weights(spark):
    data = os.path.join(data_root(), "sf0.01")
    w = classification.balance_weights(spark, data).first()
    assert w.pos_weight == w.train_neg / w.train_pos
    mv = classification.view(spark, data)
    neg, pos = mv.filter("es_cliente = 0").count(), mv.filter("es_cliente = 1").count()
    assert abs(w.pos_weight - neg / pos) <= 0.01 * neg / pos
    assert abs(w.train_neg + w.train_pos - 0.8 * (neg + pos)) <= 2


def test_csv_export_reads_back_as_text(spark):
    data = os.path.join(data_root(), "odd")
    path_rows = storage.export_notices_csv(spark, data).first()
    view = reports.view(spark, data).select(*NOTICE_COLUMNS)
    assert path_rows.rows == view.count()
    # Python's csv module must read the same text back from a local export.
    from embargo_spark.sources.exports import export_csv
    from embargo_spark.session import work_path

    folder = work_path(spark, "test_csv")
    export_csv(view, folder)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    rows = []
    for name in sorted(os.listdir(local)):
        if name.endswith(".csv"):
            with open(os.path.join(local, name), encoding="utf-8", newline="") as fh:
                reader = csv.reader(fh)
                assert next(reader) == NOTICE_COLUMNS
                rows.extend(reader)
    assert len(rows) == path_rows.rows
    by_id = {}
    for r in view.select("id", "direccion", "nombres").collect():
        by_id.setdefault(r.id, set()).add((r.direccion or "", r.nombres or ""))
    assert all((r[4], r[13]) in by_id.get(r[0] or None, set()) for r in rows[:500])
