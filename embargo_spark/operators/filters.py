"""Dashboard selections: facet filters, text search and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_status, canonical_type, document_class
from embargo_spark.functions.text import any_contains, strip
from embargo_spark.schema import NOTICE_COLUMNS

SEARCH_COLUMNS = ["entidad_bancaria", "ciudad", "entidad_remitente", "nombres", "identificacion"]


def facet_filter(
    view: DataFrame,
    banks: list[str] | None = None,
    cities: list[str] | None = None,
    statuses: list[str] | None = None,
    types: list[str] | None = None,
    documents: list[str] | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """Rows matching every non-empty selection (AND across facets, OR within one).

    Banks compare trimmed and upper-cased, cities and months exactly, and
    status, type and document by their canonical value, so an unknown status
    or type in a list matches nothing.  An empty or missing list does not
    restrict.  Everything becomes one predicate that Catalyst can push down.
    """
    terms = []
    if banks:
        wanted = sorted({b.strip().upper() for b in banks})
        terms.append(F.upper(strip(F.col("entidad_bancaria"))).isin(wanted))
    if cities:
        terms.append(F.col("ciudad").isin(list(cities)))
    if statuses:
        terms.append(canonical_status(F.col("estado_embargo")).isin(list(statuses)))
    if types:
        terms.append(canonical_type(F.col("tipo_embargo")).isin(list(types)))
    if documents:
        terms.append(document_class(F.col("tipo_documento")).isin(list(documents)))
    if months:
        terms.append(F.col("mes").isin(list(months)))
    if not terms:
        return view
    cond = terms[0]
    for t in terms[1:]:
        cond = cond & t
    return view.filter(F.coalesce(cond, F.lit(False)))


def text_search(view: DataFrame, term: str | None, min_length: int = 3, cols: list[str] | None = None) -> DataFrame:
    """Rows where any search column contains ``term`` literally, ignoring case.

    Terms shorter than ``min_length`` characters filter nothing; null columns
    never match; no accent folding is applied.
    """
    if term is None or len(term) < min_length:
        return view
    return view.filter(any_contains(cols or SEARCH_COLUMNS, term))


#: The fixed order of report pages.
PAGE_ORDER = ["fecha_banco", "id", *[c for c in NOTICE_COLUMNS if c not in ("fecha_banco", "id")]]


def page_rows(view: DataFrame, page: int = 1, size: int = 100, order: list[str] | None = None) -> DataFrame:
    """One page of rows in a fixed order, with each row's 1-based position.

    The order is ``order`` (default: bank date, id, then the other notice
    columns), ascending with nulls first.  Spark keeps only the first
    ``page·size`` rows per task before the final merge.
    """
    cols = order or PAGE_ORDER
    keys = [F.col(c).asc_nulls_first() for c in cols]
    skip = (page - 1) * size
    top = view.orderBy(*keys).offset(skip).limit(size)
    numbered = top.withColumn(
        "row_number", (F.row_number().over(Window.orderBy(*keys)) + F.lit(skip)).cast("long")
    )
    return numbered.select("row_number", *view.columns)
