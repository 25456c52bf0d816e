"""Dashboard report jobs over the report view of the stored notice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embargo_spark.operators import cleaning, filters, reports
from embargo_spark.plans.sql import (
    NORMALIZED_CTE,
    NOTICE_SELECT,
    REPORT_VIEW_CTE,
    canonical_status_sql,
    canonical_type_sql,
    document_class_sql,
    strip_sql,
    valid_month_sql,
)
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.session import read_table, table_folder
from embargo_spark.sources import pages, search_index

# A dashboard request: the facet selection and the search term used by the
# filtered reports below unless the caller passes its own.
DASHBOARD_SELECTION = {
    "banks": ["COLPATRIA", " santander"],
    "cities": [],
    "statuses": ["SIN_CONFIRMAR", "PROCESADO_CON_ERRORES"],
    "types": ["JUDICIAL"],
    "documents": ["Embargo", "Desembargo"],
    "months": ["2023-06", "2023-07", "2024-01"],
}
DASHBOARD_SEARCH = "quiñon"
# Searches that are answered together: names, a sender, part of an id and signs that stand for themselves.
SEARCH_TERMS = [DASHBOARD_SEARCH, "Recaudo Fiscal", "950100000", "y cia s.a.s", "%fiscal"]


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report view of the stored notices."""
    return cleaning.report_view(read_table(spark, data_dir, "notices"))


def _in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def facet_filter(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Report rows passing a facet selection (AND across facets, OR within one)."""
    return filters.facet_filter(view(spark, data_dir), **(selection or DASHBOARD_SELECTION))


_FACET_WHERE = " AND ".join([
    f"upper({strip_sql('entidad_bancaria')}) IN {_in(sorted({b.strip().upper() for b in DASHBOARD_SELECTION['banks']}))}",
    f"{canonical_status_sql('estado_embargo')} IN {_in(DASHBOARD_SELECTION['statuses'])}",
    f"{canonical_type_sql('tipo_embargo')} IN {_in(DASHBOARD_SELECTION['types'])}",
    f"{document_class_sql('tipo_documento')} IN {_in(DASHBOARD_SELECTION['documents'])}",
    f"mes IN {_in(DASHBOARD_SELECTION['months'])}",
])
FACET_FILTER_SQL = f"WITH {REPORT_VIEW_CTE} SELECT {NOTICE_SELECT} FROM rv WHERE {_FACET_WHERE}"


def text_search(spark: SparkSession, data_dir: str, term: str = DASHBOARD_SEARCH) -> DataFrame:
    """Report rows whose bank, city, sender, name or defendant id contains ``term``."""
    return filters.text_search(view(spark, data_dir), term)


_SEARCH_WHERE = " OR ".join(
    f"coalesce(contains(lower({c}), lower('{DASHBOARD_SEARCH}')), false)" for c in filters.SEARCH_COLUMNS
)
TEXT_SEARCH_SQL = f"WITH {REPORT_VIEW_CTE} SELECT {NOTICE_SELECT} FROM rv WHERE {_SEARCH_WHERE}"


def search_many_terms(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Each search term with the report rows that contain it, from a stored index that names the files to read."""
    path = table_folder(spark, "search_index", data_dir)
    rows = view(spark, data_dir).select(*NOTICE_COLUMNS)
    search_index.write_index(rows, filters.SEARCH_COLUMNS, ["identificacion", "nombres"], path)
    return search_index.search(spark, path, NOTICE_DDL, filters.SEARCH_COLUMNS, SEARCH_TERMS if terms is None else terms)


_TERM_MATCHES = " OR ".join(f"coalesce(contains(lower({c}), lower(term)), false)" for c in filters.SEARCH_COLUMNS)
SEARCH_MANY_TERMS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, terms AS (SELECT unnest([{', '.join(map(repr, SEARCH_TERMS))}]) AS term) "
    f"SELECT term, {NOTICE_SELECT} FROM rv JOIN terms ON {_TERM_MATCHES}"
)


def filtered_kpis(spark: SparkSession, data_dir: str, selection: dict | None = None, term: str = DASHBOARD_SEARCH) -> DataFrame:
    """Key figures of the report view after a facet selection and a text search."""
    rows = filters.text_search(filters.facet_filter(view(spark, data_dir), **(selection or DASHBOARD_SELECTION)), term)
    return reports.kpi_summary(rows)


def _kpi_sql(source: str) -> str:
    return (
        "SELECT count(*) AS notices, CAST(coalesce(sum(montoaembargar), 0) AS DECIMAL(38,2)) AS amount_total, "
        "coalesce(avg(CAST(montoaembargar AS DOUBLE)), 0) AS amount_mean, "
        f"count(*) FILTER (WHERE upper({strip_sql('estado_embargo')}) = 'ACTIVO') AS active, "
        "count(*) FILTER (WHERE es_cliente = 1) AS clients, "
        "coalesce(100.0 * count(*) FILTER (WHERE es_cliente = 1) / nullif(count(*), 0), 0) AS client_pct, "
        "coalesce(count(*) / nullif(count(DISTINCT mes), 0), 0) AS notices_per_month, "
        "count(*) FILTER (WHERE contains(upper(tipo_embargo), 'JUDICIAL')) AS judicial, "
        f"count(*) FILTER (WHERE contains(upper(tipo_embargo), 'COACTIVO')) AS coactivo FROM {source}"
    )


FILTERED_KPIS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, sel AS (SELECT * FROM rv WHERE ({_FACET_WHERE}) AND ({_SEARCH_WHERE})) " + _kpi_sql("sel")
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures of the report view."""
    return reports.kpi_summary(view(spark, data_dir))


KPI_SUMMARY_SQL = f"WITH {REPORT_VIEW_CTE} " + _kpi_sql("rv")


def page_rows(spark: SparkSession, data_dir: str, page: int = 3, size: int = 100) -> DataFrame:
    """One page of report rows in bank-date, id, then column order."""
    return filters.page_rows(view(spark, data_dir), page, size)


_PAGE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["fecha_banco", "id"] + [c for c in NOTICE_SELECT.split(", ") if c not in ("fecha_banco", "id")])
PAGE_ROWS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, numbered AS (SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) AS row_number, "
    f"{NOTICE_SELECT} FROM rv) SELECT * FROM numbered WHERE row_number BETWEEN 201 AND 300"
)


def report_pages(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The whole report view in numbered pages, from a stored copy that gives any page without sorting again."""
    path = table_folder(spark, "report_pages", data_dir)
    pages.write_pages(view(spark, data_dir).select(*NOTICE_COLUMNS), filters.PAGE_ORDER, path)
    return pages.read_pages(spark, path, NOTICE_DDL, size).select("page", "row_number", *NOTICE_COLUMNS)


REPORT_PAGES_SQL = (
    f"WITH {REPORT_VIEW_CTE}, numbered AS (SELECT row_number() OVER (ORDER BY {_PAGE_ORDER}) AS row_number, {NOTICE_SELECT} FROM rv) "
    "SELECT (row_number - 1) // 100 + 1 AS page, * FROM numbered"
)


def monthly_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each raw type among the rows of each valid month label."""
    return reports.monthly_type_share(view(spark, data_dir))


MONTHLY_TYPE_SHARE_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT mes, tipo_embargo, count(*) AS n FROM rv WHERE {valid_month_sql('mes')} "
    "GROUP BY mes, tipo_embargo) SELECT mes, tipo_embargo, n, n / sum(n) OVER (PARTITION BY mes) AS share FROM c"
)


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values each report filter offers, in display order."""
    return reports.facet_options(view(spark, data_dir))


FACET_OPTIONS_SQL = (
    f"WITH {REPORT_VIEW_CTE}, "
    f"b AS (SELECT DISTINCT upper({strip_sql('entidad_bancaria')}) AS value FROM rv), "
    f"s AS (SELECT DISTINCT {canonical_status_sql('estado_embargo')} AS value FROM rv), "
    f"t AS (SELECT DISTINCT {canonical_type_sql('tipo_embargo')} AS value FROM rv), "
    f"d AS (SELECT DISTINCT {document_class_sql('tipo_documento')} AS value FROM rv), "
    f"m AS (SELECT DISTINCT mes AS value FROM rv), "
    f"anyvalid AS (SELECT count(*) > 0 AS ok FROM m WHERE {valid_month_sql('value')}), "
    "opts AS ("
    "SELECT 'bank' AS facet, value, list_position(['FALABELLA','COLPATRIA','COOPCENTRAL','SANTANDER'], value) AS k FROM b "
    "WHERE value IN ('FALABELLA','COLPATRIA','COOPCENTRAL','SANTANDER') "
    "UNION ALL SELECT 'city', ciudad, 0 FROM (SELECT DISTINCT ciudad FROM rv) "
    "UNION ALL SELECT 'status', value, list_position(['CONFIRMADO','PROCESADO','SIN_CONFIRMAR','PROCESADO_CON_ERRORES'], value) FROM s WHERE value IS NOT NULL "
    "UNION ALL SELECT 'type', value, list_position(['JUDICIAL','COACTIVO'], value) FROM t WHERE value IS NOT NULL "
    "UNION ALL SELECT 'document', value, list_position(['Embargo','Desembargo','Requerimiento','No procesable'], value) FROM d "
    f"UNION ALL SELECT 'month', value, 0 FROM m WHERE {valid_month_sql('value')} OR NOT (SELECT ok FROM anyvalid)) "
    "SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY k, value) AS INTEGER) AS position FROM opts"
)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid month label: notices and distinct defendants, in date order."""
    return reports.monthly_volume(view(spark, data_dir))


MONTHLY_VOLUME_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT mes, count(*) AS notices, count(DISTINCT identificacion) AS defendants "
    f"FROM rv WHERE {valid_month_sql('mes')} GROUP BY mes) "
    "SELECT mes, CAST(row_number() OVER (ORDER BY mes) AS INTEGER) AS ordinal, notices, defendants FROM c"
)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of notices per canonical garnishment type."""
    return reports.type_distribution(view(spark, data_dir))


TYPE_DISTRIBUTION_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT {canonical_type_sql('tipo_embargo')} AS tipo, count(*) AS n FROM rv GROUP BY 1) "
    "SELECT tipo, n, n / sum(n) OVER () AS share FROM c WHERE tipo IS NOT NULL"
)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of notices per canonical status, with its business-order position."""
    return reports.status_distribution(view(spark, data_dir))


STATUS_DISTRIBUTION_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT {canonical_status_sql('estado_embargo')} AS estado, count(*) AS n FROM rv GROUP BY 1) "
    "SELECT estado, CAST(list_position(['CONFIRMADO','PROCESADO','SIN_CONFIRMAR','PROCESADO_CON_ERRORES'], estado) AS INTEGER) AS position, n "
    "FROM c WHERE estado IS NOT NULL"
)


def client_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of client and non-client notices."""
    return reports.client_distribution(view(spark, data_dir))


CLIENT_DISTRIBUTION_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT es_cliente, count(*) AS n FROM rv GROUP BY 1) "
    "SELECT es_cliente, CASE WHEN es_cliente = 1 THEN 'Cliente' ELSE 'No Cliente' END AS label, n, "
    "n / sum(n) OVER () AS share FROM c"
)


def amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact amount total per city, ranked largest first."""
    return reports.amount_by_city(view(spark, data_dir))


AMOUNT_BY_CITY_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT ciudad, CAST(sum(montoaembargar) AS DECIMAL(38,2)) AS amount, count(*) AS n "
    "FROM rv GROUP BY ciudad) SELECT ciudad, amount, n, "
    "CAST(row_number() OVER (ORDER BY amount DESC, ciudad) AS INTEGER) AS rank FROM c"
)


def top_cities_by_amount(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty cities with the largest amount to garnish."""
    return reports.top_cities_by_amount(view(spark, data_dir), k)


TOP_CITIES_BY_AMOUNT_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT ciudad, CAST(sum(montoaembargar) AS DECIMAL(38,2)) AS amount "
    "FROM rv GROUP BY ciudad), r AS (SELECT ciudad, amount, "
    "CAST(row_number() OVER (ORDER BY amount DESC, ciudad) AS INTEGER) AS rank FROM c) SELECT * FROM r WHERE rank <= 20"
)


def city_bank_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-by-bank counts, zero-filled, for the first ten cities alphabetically."""
    return reports.city_bank_crosstab(view(spark, data_dir))


CITY_BANK_CROSSTAB_SQL = (
    f"WITH {REPORT_VIEW_CTE}, cities AS (SELECT DISTINCT ciudad FROM rv ORDER BY ciudad LIMIT 10), "
    "banks AS (SELECT DISTINCT entidad_bancaria FROM rv), "
    "c AS (SELECT ciudad, entidad_bancaria, count(*) AS n FROM rv GROUP BY 1, 2) "
    "SELECT g.ciudad, g.entidad_bancaria, coalesce(c.n, 0) AS n FROM (SELECT * FROM cities, banks) g "
    "LEFT JOIN c ON c.ciudad = g.ciudad AND c.entidad_bancaria = g.entidad_bancaria"
)


def zero_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, positive and negative amount counts and the zero share."""
    return reports.zero_amount_profile(view(spark, data_dir))


ZERO_AMOUNT_PROFILE_SQL = (
    f"WITH {REPORT_VIEW_CTE} SELECT count(*) FILTER (WHERE montoaembargar = 0) AS zero, "
    "count(*) FILTER (WHERE montoaembargar > 0) AS positive, count(*) FILTER (WHERE montoaembargar < 0) AS negative, "
    "count(*) FILTER (WHERE montoaembargar <> 0) AS nonzero, count(*) AS total, "
    "coalesce(count(*) FILTER (WHERE montoaembargar = 0) / nullif(count(*), 0), 0) AS zero_share FROM rv"
)


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of positive amounts with exact quartiles."""
    return reports.amount_stats(view(spark, data_dir))


_POSITIVE = f"WITH {REPORT_VIEW_CTE}, p AS (SELECT CAST(montoaembargar AS DOUBLE) AS x FROM rv WHERE montoaembargar > 0) "
AMOUNT_STATS_SQL = (
    _POSITIVE + "SELECT count(*) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, CASE WHEN count(*) >= 2 THEN stddev_samp(x) END AS stddev FROM p"
)


def amount_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of positive amounts for very large inputs."""
    return reports.amount_stats_approx(view(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences on positive amounts with inlier and outlier counts."""
    return reports.amount_outliers(view(spark, data_dir))


_FENCES = (
    _POSITIVE + ", q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p), "
    "f AS (SELECT q1, q3, greatest(0, q1 - 1.5 * (q3 - q1)) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q) "
)
AMOUNT_OUTLIERS_SQL = (
    _FENCES + "SELECT q1, q3, lower, upper, (SELECT count(*) FROM p WHERE x BETWEEN lower AND upper) AS inliers, "
    "(SELECT count(*) FROM p WHERE NOT (x BETWEEN lower AND upper)) AS outliers, "
    "(SELECT count(*) FROM p WHERE NOT (x BETWEEN lower AND upper)) / nullif((SELECT count(*) FROM p), 0) AS outlier_share FROM f"
)


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Counts of inlier amounts in fifty equal bins."""
    return reports.amount_histogram(view(spark, data_dir), bins)


AMOUNT_HISTOGRAM_SQL = (
    _FENCES + ", i AS (SELECT x FROM p, f WHERE x BETWEEN lower AND upper), "
    "s AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / 50 AS w, count(*) AS c FROM i), "
    "g AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 51) t(b)), "
    "lab AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(50, (SELECT max(g.bin) FROM g WHERE i.x >= s.m + (g.bin - 1) * s.w)) END AS bin "
    "FROM i, s) "
    "SELECT g.bin, s.m + (g.bin - 1) * s.w AS lower, s.m + g.bin * s.w AS upper, "
    "(SELECT count(*) FROM lab WHERE lab.bin = g.bin) AS n FROM g, s WHERE s.c > 0"
)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent cities, officers, senders and raw document types."""
    return reports.top_values(view(spark, data_dir))


TOP_VALUES_SQL = (
    f"WITH {REPORT_VIEW_CTE}, l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS facet, {c} AS value FROM rv" for c in ["ciudad", "funcionario", "entidad_remitente", "tipo_documento"])
    + "), c AS (SELECT facet, value, count(*) AS n FROM l GROUP BY 1, 2), "
    "r AS (SELECT facet, value, n, CAST(row_number() OVER (PARTITION BY facet ORDER BY n DESC, value) AS INTEGER) AS rank FROM c) "
    "SELECT * FROM r WHERE rank <= 10"
)


def bank_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four allowed banks ranked by notice count."""
    return reports.bank_ranking(view(spark, data_dir))


BANK_RANKING_SQL = (
    f"WITH {REPORT_VIEW_CTE}, c AS (SELECT upper({strip_sql('entidad_bancaria')}) AS bank, count(*) AS n FROM rv "
    "WHERE upper(" + strip_sql("entidad_bancaria") + ") IN ('FALABELLA','COLPATRIA','COOPCENTRAL','SANTANDER') GROUP BY 1) "
    "SELECT bank, n, CAST(row_number() OVER (ORDER BY n DESC, bank) AS INTEGER) AS rank FROM c"
)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key figures for every combination of the dashboard's filters, stored so that selections need no notices."""
    path = table_folder(spark, "dashboard_cube", data_dir)
    cube = reports.dashboard_cube(view(spark, data_dir))
    cube.write.mode("overwrite").parquet(path)
    return spark.read.schema(cube.schema).parquet(path)


DASHBOARD_CUBE_SQL = (
    f"WITH {REPORT_VIEW_CTE} SELECT upper({strip_sql('entidad_bancaria')}) AS bank, ciudad, "
    f"{canonical_status_sql('estado_embargo')} AS status, {canonical_type_sql('tipo_embargo')} AS type, "
    f"{document_class_sql('tipo_documento')} AS document, mes, count(*) AS notices, sum(montoaembargar) AS amount_total, "
    f"count(*) FILTER (WHERE upper({strip_sql('estado_embargo')}) = 'ACTIVO') AS active, "
    "count(*) FILTER (WHERE es_cliente = 1) AS clients, "
    "count(*) FILTER (WHERE contains(upper(tipo_embargo), 'JUDICIAL')) AS judicial, "
    "count(*) FILTER (WHERE contains(upper(tipo_embargo), 'COACTIVO')) AS coactivo FROM rv GROUP BY 1, 2, 3, 4, 5, 6"
)


def open_garnishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per defendant: garnishments still open, their amount, the banks and the earliest date."""
    return reports.open_garnishments(cleaning.normalize_categories(read_table(spark, data_dir, "notices")))


OPEN_GARNISHMENTS_SQL = (
    f"WITH {NORMALIZED_CTE}, n AS (SELECT regexp_replace(identificacion, '[.\\s]', '', 'g') AS defendant, *, "
    f"{document_class_sql('tipo_documento')} AS class FROM norm) "
    "SELECT defendant, count(*) AS notices, sum(montoaembargar) AS amount, "
    "coalesce(list_sort(list(DISTINCT entidad_bancaria) FILTER (WHERE entidad_bancaria IS NOT NULL)), []) AS banks, "
    "min(fecha_banco) AS since FROM n WHERE class = 'Embargo' AND defendant <> '' AND NOT EXISTS ("
    "SELECT 1 FROM n r WHERE r.class = 'Desembargo' AND r.defendant = n.defendant AND r.entidad_remitente = n.entidad_remitente "
    "AND r.entidad_bancaria = n.entidad_bancaria AND r.fecha_banco >= n.fecha_banco) GROUP BY defendant"
)
