"""Extract parsing against Python's csv module, on the stored lines and on lines built here."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from embargo_spark.schema import NOTICE_COLUMNS
from embargo_spark.sources import extracts
from tests.conftest import data_root

LINE_SCHEMA = "file_id bigint, line_no int, raw binary"


def _decode(raw: bytes) -> tuple[str, str]:
    try:
        text, enc = raw.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = raw.decode("latin-1"), "ISO-8859-1"
    return (text[:-1] if text.endswith("\r") else text), enc


def _expected_rows(lines):
    """Brute force: decode, csv-split, repair, one row per data line."""
    out = {}
    for file_id, line_no, raw in lines:
        text, _ = _decode(bytes(raw))
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        n = len(fields)
        if n < 23:
            fields = fields + [""] * (23 - n)
            kind = "padded"
        elif n > 23:
            k = n - 23
            fields = fields[:4] + [",".join(fields[4:5 + k])] + fields[5 + k:]
            kind = "folded"
        else:
            kind = "none"
        out[(file_id, line_no)] = (n, kind, tuple(fields))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_rows_match_csv_module(spark, scale):
    path = os.path.join(data_root(), scale, "extract_lines.parquet")
    lines_df = spark.read.parquet(path)
    want = _expected_rows([(r.file_id, r.line_no, r.raw) for r in lines_df.collect()])
    got = {
        (r.file_id, r.line_no): (r.n_fields, r.repair, tuple(r[c] for c in NOTICE_COLUMNS))
        for r in extracts.parse_rows(lines_df).collect()
    }
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [want[k] for k in bad[:1]], [got[k] for k in bad[:1]])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_lines_match_python(spark, scale):
    lines_df = spark.read.parquet(os.path.join(data_root(), scale, "extract_lines.parquet"))
    want = {(r.file_id, r.line_no): _decode(bytes(r.raw)) for r in lines_df.collect()}
    got = {(r.file_id, r.line_no): (r.text, r.encoding) for r in extracts.decode_lines(lines_df).collect()}
    assert got == want


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in rows], LINE_SCHEMA)


HEADER = ",".join(c.upper() for c in NOTICE_COLUMNS).encode()


def _row(fields):
    return ",".join(fields).encode("utf-8")


def test_repairs_short_long_and_quoted_rows(spark):
    # Field values are made up for the test.
    base = [f"v{i}" for i in range(23)]
    short = base[:21]
    long = base[:4] + ["CALLE 1", " APTO 2", " TORRE 3"] + base[5:]
    quoted = base[:4] + ['"CALLE 9, OFICINA 2"'] + base[5:]
    df = _lines(spark, [(1, 1, HEADER), (1, 2, _row(short)), (1, 3, _row(long)), (1, 4, _row(quoted)), (1, 5, b""), (1, 6, b"\r")])
    rows = {r.line_no: r for r in extracts.parse_rows(df).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2].repair == "padded" and rows[2].n_fields == 21 and rows[2].tipo_carta == "" and rows[2].es_cliente == ""
    assert rows[3].repair == "folded" and rows[3].n_fields == 25
    assert rows[3].direccion == "CALLE 1, APTO 2, TORRE 3" and rows[3].funcionario == "v5" and rows[3].tipo_carta == "v22"
    assert rows[4].repair == "none" and rows[4].direccion == "CALLE 9, OFICINA 2"


def test_same_word_in_both_encodings(spark):
    # A made-up row whose city is written once in UTF-8 and once in Latin-1.
    fields = [f"v{i}" for i in range(23)]
    fields[1] = "BOGOTÁ"
    utf8 = ",".join(fields).encode("utf-8")
    latin = (",".join(fields) + "\r").encode("latin-1")
    df = _lines(spark, [(1, 1, HEADER), (1, 2, utf8), (2, 1, HEADER), (2, 2, latin)])
    cities = [r.ciudad for r in extracts.parse_rows(df).orderBy("file_id").collect()]
    assert cities == ["BOGOTÁ", "BOGOTÁ"]
    enc = {r.file_id: r.encoding for r in extracts.decode_lines(df).filter("line_no = 2").collect()}
    assert enc == {1: "UTF-8", 2: "ISO-8859-1"}


def test_every_row_has_23_fields(spark):
    widths = [1, 5, 22, 23, 24, 30]
    rows = [(1, 1, HEADER)] + [(1, i + 2, _row([f"x{j}" for j in range(w)])) for i, w in enumerate(widths)]
    parsed = extracts.parse_rows(_lines(spark, rows))
    sizes = parsed.select(F.size(F.array(*NOTICE_COLUMNS)).alias("s")).distinct().collect()
    assert [r.s for r in sizes] == [23]
    assert sorted(r.n_fields for r in parsed.collect()) == widths


def test_ingest_audit_counts_and_empty_files(spark):
    base = [f"v{i}" for i in range(23)]
    lines_df = _lines(spark, [(1, 1, HEADER), (1, 2, _row(base[:20])), (1, 3, _row(base + ["x"])), (1, 4, b""), (1, 5, _row(base))])
    files = spark.createDataFrame([(1, "a.csv"), (2, "empty.csv")], "file_id bigint, file_name string")
    got = {r.file_id: tuple(r)[2:] for r in extracts.ingest_audit(files, lines_df).collect()}
    assert got == {1: (5, 3, 1, 1, 3), 2: (0, 0, 0, 0, 0)}


def test_header_audit(spark):
    names = [c.upper() for c in NOTICE_COLUMNS]
    good = ("﻿" + ",".join(f"  {n} " for n in names)).encode("utf-8")
    misspelt = ",".join(n if n != "IDENTIFICACION" else "IDENTIFICACIÓN" for n in names[:-1]).encode("utf-8")
    lines_df = _lines(spark, [(1, 1, good), (2, 1, misspelt), (3, 2, b"x")])
    files = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "file_id bigint, file_name string")
    got = {r.file_id: (r.missing, r.ok) for r in extracts.header_audit(files, lines_df).collect()}
    assert got[1] == ([], True)
    assert got[2] == (["identificacion", "tipo_carta"], False)
    assert got[3] == ([c for c in NOTICE_COLUMNS], False)


def test_random_csv_rows_round_trip(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "B", "ñ", "É", " ", ",", '"', "1", ".", "-", "'"]
    rows, expected = [(1, 1, HEADER)], {}
    for i in range(400):
        width = rng.choice([1, 5, 22, 23, 23, 23, 24, 26])
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(width)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        line = buf.getvalue()
        encoding = "utf-8" if i % 3 else "latin-1"
        rows.append((1, i + 2, line.encode(encoding)))
        expected[i + 2] = next(csv.reader([line]))
    parsed = {r.line_no: r for r in extracts.parse_rows(_lines(spark, rows)).collect()}
    for line_no, fields in expected.items():
        r = parsed[line_no]
        assert r.n_fields == len(fields)
        got = [r[c] for c in NOTICE_COLUMNS]
        assert len(got) == 23
        if len(fields) <= 23:
            assert got[: len(fields)] == fields and all(v == "" for v in got[len(fields):])
        else:
            k = len(fields) - 23
            assert got == fields[:4] + [",".join(fields[4 : 5 + k])] + fields[5 + k :]


def test_long_quoted_fields_and_repeated_carriage_returns(spark):
    from embargo_spark.sources.extracts import decoded_text, split_fields

    df = spark.createDataFrame([('a,"' + "x, " * 40_000 + '",b',)], "line string")
    assert [len(f) for f in df.select(split_fields(df.line)).first()[0]] == [1, 120_000, 1]
    df = spark.createDataFrame([(b"a\r\r",)], "raw binary")
    assert df.select(decoded_text(df.raw)).first()[0] == "a\r"


def test_files_are_read_line_by_line_with_every_byte(spark, tmp_path):
    files = {
        1: b"\xef\xbb\xbfID,CIUDAD\r\n1,BOGOT\xc1\r\n\n2,\xc3\xb1\n",
        2: b"ID\n" + b"".join(b"%d,x\n" % i for i in range(5_000)) + b"last",
        3: b"\xef\xbb\xbfno newline",
        4: b"",
    }
    for number, content in files.items():
        (tmp_path / f"{number}.csv").write_bytes(content)
    (tmp_path / "notes.txt").write_text("no extract")
    want = {
        (number, i): line
        for number, content in files.items()
        for i, line in enumerate(content.removesuffix(b"\n").split(b"\n") if content else [], 1)
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for paths in (str(tmp_path), f"{tmp_path}/*.csv", [f"{tmp_path}/{n}.csv" for n in files]):
            got = extracts.read_lines(spark, paths).collect()
            assert len(got) == len(want)
            assert {(r["file_id"], r["line_no"]): bytes(r["raw"]) for r in got} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reading_no_file_is_an_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no extract")
    with pytest.raises(FileNotFoundError):
        extracts.read_lines(spark, str(tmp_path))
