"""SQL building blocks shared by the SQL statements kept beside the jobs.

They restate, in portable SQL, the cleaning rules of ``embargo_spark.functions``
so each statement can rebuild the report or model view from the raw tables.
"""

from __future__ import annotations

from embargo_spark.functions.categories import STATUS_ALIASES, TYPE_ALIASES
from embargo_spark.schema import CATEGORY_COLUMNS, NOTICE_COLUMNS, REPORT_COLUMNS


def strip_sql(x: str) -> str:
    """Remove leading and trailing white space."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def category_sql(x: str) -> str:
    """Trimmed upper-cased category, null for empty and null-like words."""
    u = f"upper({strip_sql(x)})"
    return f"CASE WHEN {u} IN ('', 'NAN', 'NONE', 'NULL') THEN NULL ELSE {u} END"


def valid_month_sql(x: str) -> str:
    """True for a well-formed yyyy-MM label."""
    return f"regexp_matches({x}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$')"


def _lookup_sql(key: str, aliases: dict[str, list[str]]) -> str:
    whens = " ".join(
        f"WHEN {key} IN ({', '.join(repr(a) for a in names)}) THEN '{canon}'" for canon, names in aliases.items()
    )
    return f"CASE {whens} ELSE NULL END"


def canonical_status_sql(x: str) -> str:
    """Canonical status of a raw value."""
    key = f"regexp_replace(regexp_replace(upper({strip_sql(x)}), '[ -]', '_', 'g'), '_+$', '')"
    return _lookup_sql(key, STATUS_ALIASES)


def canonical_type_sql(x: str) -> str:
    """Canonical type of a raw value."""
    key = f"regexp_replace(regexp_replace(upper({strip_sql(x)}), '[ ]', '_', 'g'), '_+$', '')"
    return _lookup_sql(key, TYPE_ALIASES)


def document_class_sql(x: str) -> str:
    """Document class of a raw value."""
    v = f"coalesce(upper({strip_sql(x)}), '')"
    return (
        f"CASE WHEN contains({v}, 'NO') AND contains({v}, 'PROCES') THEN 'No procesable' "
        f"WHEN contains({v}, 'REQUER') THEN 'Requerimiento' "
        f"WHEN contains({v}, 'DESEM') OR contains({v}, 'LEVANT') THEN 'Desembargo' ELSE 'Embargo' END"
    )


_NORMALIZED_SELECT = ", ".join(
    f"{category_sql(c)} AS {c}" if c in CATEGORY_COLUMNS else c for c in NOTICE_COLUMNS
)

# CTE ``norm``: every notice with normalised categories.
NORMALIZED_CTE = f"norm AS (SELECT {_NORMALIZED_SELECT} FROM notices)"

# CTEs ``norm`` and ``rv``: the report view.
REPORT_VIEW_CTE = (
    NORMALIZED_CTE
    + ", rv AS (SELECT * FROM norm WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REPORT_COLUMNS)
    + ")"
)

# Column list of the notice table, in column order.
NOTICE_SELECT = ", ".join(NOTICE_COLUMNS)
