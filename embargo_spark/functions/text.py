"""Text cleaning rules shared by ingest, reports and models."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that stand for a missing category value once upper-cased.
NULL_WORDS = ["", "NAN", "NONE", "NULL"]

# White space removed around values: ASCII blanks and controls, plus the
# Unicode space characters (no-break, ogham, en/em and other typographic
# spaces, line and paragraph separators, narrow no-break, math and ideographic
# spaces, next-line).
WHITESPACE = (
    " \t\n\r\f\v"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\u0085"
)

# A well-formed month label: four digits, a hyphen, 01 to 12.
VALID_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode spaces and tabs included)."""
    return F.btrim(col, F.lit(WHITESPACE))


def category(col: Column) -> Column:
    """Trim and upper-case a category; empty and null-like words become null."""
    cleaned = F.upper(strip(col))
    return F.when(cleaned.isin(NULL_WORDS), F.lit(None).cast("string")).otherwise(cleaned)


def empty_to_null(col: Column) -> Column:
    """Empty text becomes null; anything else is kept as it is."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def is_valid_month(col: Column) -> Column:
    """True for a ``yyyy-MM`` label with a real month, false otherwise (null stays null)."""
    return col.rlike(VALID_MONTH_PATTERN)


def contains_ignore_case(col: Column, term: str) -> Column:
    """Literal, case-blind substring test; a null column never matches."""
    return F.coalesce(F.contains(F.lower(col), F.lit(term.lower())), F.lit(False))


def any_contains(columns: list[str], term: str) -> Column:
    """True where one of ``columns`` contains ``term`` literally, ignoring case."""
    return reduce(or_, [contains_ignore_case(F.col(c), term) for c in columns])
