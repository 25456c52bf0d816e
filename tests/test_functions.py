"""Edge cases of the per-value cleaning rules, on rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_status, canonical_type, document_class
from embargo_spark.functions.text import category, is_valid_month
from embargo_spark.functions.values import client_flag, coerce_amount, parse_timestamp


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_coerce_amount(spark):
    got = _one_col(spark, ["1e3", "1,5", "", "-4", "N/D", " 12.345 ", "$ 1.200.000", None, "7.005", "+3"], coerce_amount)
    assert got == [Decimal("1000.00"), Decimal("0.00"), Decimal("0.00"), Decimal("-4.00"), Decimal("0.00"),
                   Decimal("12.35"), Decimal("0.00"), Decimal("0.00"), Decimal("7.01"), Decimal("3.00")]


def test_client_flag(spark):
    got = _one_col(spark, ["sí", "y", "NO_ES_CLIENTE", "1.0", None, " SI_ES_CLIENTE ", "yes", "0", ""], client_flag)
    assert got == [1, 1, 0, 0, 0, 1, 1, 0, 0]


def test_canonical_status(spark):
    got = _one_col(spark, ["sin-confirmar", "Con Error_", "ACTIVO", "Confirmados", None, " procesado con errores "], canonical_status)
    assert got == ["SIN_CONFIRMAR", "PROCESADO_CON_ERRORES", None, "CONFIRMADO", None, "PROCESADO_CON_ERRORES"]


def test_canonical_type(spark):
    got = _one_col(spark, ["Judiciales", " COACTIVO", "EXTRAJUDICIAL", "0", None, "SIN_PROCESAR"], canonical_type)
    assert got == ["JUDICIAL", "COACTIVO", None, None, None, None]


def test_document_class(spark):
    got = _one_col(spark, ["REQUERIMIENTO DESEMBARGO", "NOTA DE PROCESO", None, "levantamiento", "NO PROCESABLE", "EMBARGO"], document_class)
    assert got == ["Requerimiento", "No procesable", "Embargo", "Desembargo", "No procesable", "Embargo"]


def test_parse_timestamp(spark):
    got = _one_col(spark, ["2024-01-05", " 2024-01-05 10:11:12 ", "2024-02-30", "sin fecha", "", "1900-01-05", "123456"], parse_timestamp)
    assert got == [
        datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 5, 10, 11, 12), None, None, None,
        datetime.datetime(1900, 1, 5), None,
    ]


def test_category(spark):
    got = _one_col(spark, [" nan ", "NULL", "  bogotá ", "\tNone", "", None, "Cali"], category)
    assert got == [None, None, "BOGOTÁ", None, None, None, "CALI"]


def test_category_is_idempotent(spark):
    once = _one_col(spark, [" a b ", "x", "nan"], category)
    twice = _one_col(spark, once, category)
    assert once == twice


def test_valid_month(spark):
    got = _one_col(spark, ["2023-7", "2024-13", "2024-01", "COLPATRIA", "2024-00", None], is_valid_month)
    assert got == [False, False, True, False, False, None]


def test_coerce_amount_random_strings(spark):
    import random
    import re
    from decimal import ROUND_HALF_UP, InvalidOperation

    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def expected(text):
        t = text.strip()
        if not number.match(t):
            return Decimal("0.00")
        try:
            value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return Decimal("0.00")
        return value if abs(value) < Decimal("1e18") else Decimal("0.00")

    rng = random.Random(11)
    pieces = ["0", "1", "5", "9", ".", ",", "e", "E", "-", "+", " ", "N/D", "$", "12", "005"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(600)]
    got = _one_col(spark, values, coerce_amount)
    assert [str(g) for g in got] == [str(expected(v)) for v in values]


def test_dates_keep_their_text_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.5",)], "v string")
        assert df.select(parse_timestamp(df.v).cast("string")).first()[0] == "2024-03-10 02:30:00.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_amounts_are_rounded_once(spark):
    df = spark.createDataFrame([("0.00499999999999999999",), ("0.005",)], "v string")
    assert [float(r[0]) for r in df.select(coerce_amount(df.v)).collect()] == [0.0, 0.01]
