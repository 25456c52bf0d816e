"""Check extract rows before they are loaded: faulty rows are set aside with the names of their faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embargo_spark.functions.text import NULL_WORDS, is_valid_month, strip
from embargo_spark.functions.values import parse_amount, parse_timestamp
from embargo_spark.operators.cleaning import typed_fields
from embargo_spark.schema import BANKS, NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.sources.extracts import parse_rows

ACCEPTED_DDL = f"file_id bigint, line_no int, {NOTICE_DDL}"
SET_ASIDE_DDL = "file_id bigint, line_no int, faults array<string>, raw binary"


def readable() -> dict[str, Column]:
    """For each checked column, in report order, whether its text can be read; null-like words are missing, not faulty."""
    checks = {
        "fecha_banco": parse_timestamp(F.col("fecha_banco")).isNotNull(),
        "fecha_oficio": parse_timestamp(F.col("fecha_oficio")).isNotNull(),
        "montoaembargar": parse_amount(F.col("montoaembargar")).isNotNull(),
        "mes": is_valid_month(strip(F.col("mes"))),
        "entidad_bancaria": F.upper(strip(F.col("entidad_bancaria"))).isin(BANKS),
    }
    return {c: ok | F.upper(strip(F.col(c))).isin(NULL_WORDS) for c, ok in checks.items()}


def faults() -> Column:
    """Names of the columns of a ``parse_rows`` row that hold something unreadable."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in readable().items()]))


def split_rows(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write every data row of ``lines`` below ``out``, either accepted and typed, or set aside with its faults.

    Both outputs come from one pass over the lines: they are two partitions of
    one write, so a row is always in exactly one of them.  Returns the two as
    read back: typed notices with their place, and (file_id, line_no, faults, raw).
    """
    rows = parse_rows(lines, keep=["raw"]).withColumn("faults", faults())
    aside = F.size("faults") > 0
    typed = typed_fields(rows, keep=["file_id", "line_no", "faults", "raw"])
    wide = typed.select(
        "file_id", "line_no", *[F.when(~aside, F.col(c)).alias(c) for c in NOTICE_COLUMNS],
        *[F.when(aside, F.col(c)).alias(c) for c in ("faults", "raw")], aside.alias("set_aside"),
    )
    wide.write.mode("overwrite").partitionBy("set_aside").parquet(out)
    written = lines.sparkSession.read.schema(f"{ACCEPTED_DDL}, faults array<string>, raw binary, set_aside boolean").parquet(out)
    accepted = written.filter(~F.col("set_aside")).select("file_id", "line_no", *NOTICE_COLUMNS)
    return accepted, written.filter("set_aside").select("file_id", "line_no", "faults", "raw")
