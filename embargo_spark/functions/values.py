"""Typed values from raw extract text: amounts, client flags and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embargo_spark.functions.text import strip
from embargo_spark.schema import AMOUNT_TYPE

# Client-flag tokens that mean "is a client", matched whole after trim and upper-case.
CLIENT_TOKENS = ["1", "SI", "SÍ", "SI_ES_CLIENTE", "CLIENTE", "TRUE", "Y", "YES"]

# Accepted dates: a day, or a day and a time with up to six digits of a second.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# A plain or exponent-form decimal number with an optional sign.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(col: Column) -> Column:
    """Amount as decimal(20,2), rounded half up; null for anything but a number."""
    text = strip(col)
    return F.when(text.rlike(_NUMBER), text.try_cast(AMOUNT_TYPE))


def coerce_amount(col: Column) -> Column:
    """Amount as decimal(20,2), rounded half up; unparseable or empty gives 0."""
    return F.coalesce(parse_amount(col), F.lit(0).cast(AMOUNT_TYPE))


def client_flag(col: Column) -> Column:
    """1 for a truthy client token, else 0 (null and empty included)."""
    token = F.upper(strip(col))
    return F.when(token.isin(CLIENT_TOKENS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def parse_timestamp(col: Column) -> Column:
    """Timestamp without zone, the same in every session's time zone; null for anything but a date."""
    text = strip(col)
    return F.when(text.rlike(_DATE), text.try_cast("timestamp_ntz"))
