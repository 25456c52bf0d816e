"""Canonical garnishment status, garnishment type and document class.

Raw values arrive in many spellings (plurals, lower case, blanks, hyphens,
trailing underscores).  These rules turn a raw value into a lookup key and map
the key through an alias table; unknown keys map to null.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from embargo_spark.functions.text import strip

# Canonical statuses in business order, with the spellings each one absorbs.
STATUS_ALIASES = {
    "CONFIRMADO": ["CONFIRMADO", "CONFIRMADOS"],
    "PROCESADO": ["PROCESADO", "PROCESADOS"],
    "SIN_CONFIRMAR": ["SIN_CONFIRMAR", "SINCONFIRMAR", "SIN_CONFIRMADO", "SINCONFIRMADO"],
    "PROCESADO_CON_ERRORES": [
        "PROCESADO_CON_ERRORES", "PROCESADOCONERRORES", "PROCESADO_CON_ERROR",
        "CON_ERROR", "CON_ERRORES", "PROCESADOCONERROR",
    ],
}
STATUS_ORDER = list(STATUS_ALIASES)

# Canonical garnishment types in display order, with their spellings.
TYPE_ALIASES = {
    "JUDICIAL": ["JUDICIAL", "JUDICIALES"],
    "COACTIVO": ["COACTIVO", "COACTIVOS"],
}
TYPE_ORDER = list(TYPE_ALIASES)

# Document classes in display order.
DOCUMENT_CLASSES = ["Embargo", "Desembargo", "Requerimiento", "No procesable"]


def _alias_map(aliases: dict[str, list[str]]) -> Column:
    pairs = [(alias, canon) for canon, names in aliases.items() for alias in names]
    return F.create_map(*chain.from_iterable((F.lit(a), F.lit(c)) for a, c in pairs))


def _key(col: Column, separators: str) -> Column:
    upper = F.upper(strip(col))
    joined = F.regexp_replace(upper, f"[{separators}]", "_")
    return F.regexp_replace(joined, "_+$", "")


def status_key(col: Column) -> Column:
    """Lookup key of a status: trimmed, upper-cased, blanks and hyphens to _, no trailing _."""
    return _key(col, " -")


def type_key(col: Column) -> Column:
    """Lookup key of a type: trimmed, upper-cased, blanks to _, no trailing _."""
    return _key(col, " ")


def canonical_status(col: Column) -> Column:
    """One of the four canonical statuses, or null for any other spelling."""
    return F.try_element_at(_alias_map(STATUS_ALIASES), status_key(col))


def canonical_type(col: Column) -> Column:
    """JUDICIAL or COACTIVO, or null for any other spelling."""
    return F.try_element_at(_alias_map(TYPE_ALIASES), type_key(col))


def document_class(col: Column) -> Column:
    """Document class by substring rules on the trimmed upper-cased value.

    The first matching rule wins: NO together with PROCES is not processable;
    REQUER is an information request; DESEM or LEVANT is a release; anything
    else, null included, is a garnishment.
    """
    v = F.coalesce(F.upper(strip(col)), F.lit(""))
    return (
        F.when(v.contains("NO") & v.contains("PROCES"), F.lit("No procesable"))
        .when(v.contains("REQUER"), F.lit("Requerimiento"))
        .when(v.contains("DESEM") | v.contains("LEVANT"), F.lit("Desembargo"))
        .otherwise(F.lit("Embargo"))
    )


def order_position(col: Column, order: list[str]) -> Column:
    """1-based position of ``col`` in ``order`` (0 when absent)."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), col).cast("int")
