"""Calendar features of a month: year, month number, ordinal, label, sine and cosine."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def month_label(col: Column) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(col, "yyyy-MM")


def month_sin(month_num: Column) -> Column:
    """Sine of 2π·month/12."""
    return F.sin(month_num * F.lit(2 * math.pi / 12))


def month_cos(month_num: Column) -> Column:
    """Cosine of 2π·month/12."""
    return F.cos(month_num * F.lit(2 * math.pi / 12))


def calendar_features(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add year, month number, ordinal (year·12 + month), label, sine and cosine."""
    d = F.col(date_col)
    return (
        df.withColumn(f"{prefix}anio", F.year(d).cast("int"))
        .withColumn(f"{prefix}mes_num", F.month(d).cast("int"))
        .withColumn(f"{prefix}ordinal", (F.year(d) * 12 + F.month(d)).cast("int"))
        .withColumn(f"{prefix}mes_label", month_label(d))
        .withColumn(f"{prefix}mes_sin", month_sin(F.month(d)))
        .withColumn(f"{prefix}mes_cos", month_cos(F.month(d)))
    )
