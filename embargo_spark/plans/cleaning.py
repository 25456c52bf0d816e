"""Cleaning jobs over the stored notice table: normalised, filled and collapsed views,
canonical spellings, month-label validity and data profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions import categories as cat
from embargo_spark.operators import cleaning, reports
from embargo_spark.plans.sql import (
    NORMALIZED_CTE,
    NOTICE_SELECT,
    REPORT_VIEW_CTE,
    canonical_status_sql,
    canonical_type_sql,
    document_class_sql,
    valid_month_sql,
)
from embargo_spark.schema import MODEL_CATEGORY_COLUMNS, NOTICE_COLUMNS
from embargo_spark.session import read_table


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored notice table."""
    return read_table(spark, data_dir, "notices")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notice with its nine category columns trimmed, upper-cased and null-like words blanked."""
    return cleaning.normalize_categories(notices(spark, data_dir))


NORMALIZE_CATEGORIES_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM norm"


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised notices with missing city, sender, type and status set to OTRO."""
    return cleaning.fill_categories(cleaning.normalize_categories(notices(spark, data_dir)))


FILL_CATEGORIES_SQL = f"WITH {NORMALIZED_CTE} SELECT " + ", ".join(
    f"coalesce({c}, 'OTRO') AS {c}" if c in MODEL_CATEGORY_COLUMNS else c for c in NOTICE_COLUMNS
) + " FROM norm"


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised notices with city, sender, type and status values on fewer than 10 rows set to OTRO."""
    return cleaning.collapse_rare(cleaning.normalize_categories(notices(spark, data_dir)), MODEL_CATEGORY_COLUMNS, 10)


COLLAPSE_RARE_SQL = f"WITH {NORMALIZED_CTE} SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY {c}) < 10 THEN 'OTRO' ELSE {c} END AS {c}"
    if c in MODEL_CATEGORY_COLUMNS else c for c in NOTICE_COLUMNS
) + " FROM norm"


def _distinct_mapping(df: DataFrame, col: str, mapped, name: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).select(col, mapped(F.col(col)).alias(name), "n")


def canonical_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw status (null included) with its canonical status and row count."""
    return _distinct_mapping(notices(spark, data_dir), "estado_embargo", cat.canonical_status, "canonical")


CANONICAL_STATUS_SQL = (
    f"SELECT estado_embargo, {canonical_status_sql('estado_embargo')} AS canonical, count(*) AS n "
    "FROM notices GROUP BY estado_embargo"
)


def canonical_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw garnishment type (null included) with its canonical type and row count."""
    return _distinct_mapping(notices(spark, data_dir), "tipo_embargo", cat.canonical_type, "canonical")


CANONICAL_TYPE_SQL = (
    f"SELECT tipo_embargo, {canonical_type_sql('tipo_embargo')} AS canonical, count(*) AS n "
    "FROM notices GROUP BY tipo_embargo"
)


def document_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw document type (null included) with its document class and row count."""
    return _distinct_mapping(notices(spark, data_dir), "tipo_documento", cat.document_class, "document_class")


DOCUMENT_CLASS_SQL = (
    f"SELECT tipo_documento, {document_class_sql('tipo_documento')} AS document_class, count(*) AS n "
    "FROM notices GROUP BY tipo_documento"
)


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices ready for reports: normalised, rows missing a report column dropped."""
    return cleaning.report_view(notices(spark, data_dir))


REPORT_VIEW_SQL = f"WITH {REPORT_VIEW_CTE} SELECT {NOTICE_SELECT} FROM rv"


def model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices ready for models: filled, rare values collapsed, dated, with calendar features."""
    return cleaning.model_view(notices(spark, data_dir))


MODEL_VIEW_SQL = (
    f"WITH {NORMALIZED_CTE}, filled AS (SELECT id, identificacion, "
    + ", ".join(f"coalesce({c}, 'OTRO') AS {c}" for c in MODEL_CATEGORY_COLUMNS)
    + ", montoaembargar, es_cliente, fecha_banco FROM norm), collapsed AS (SELECT id, identificacion, "
    + ", ".join(f"CASE WHEN count(*) OVER (PARTITION BY {c}) < 10 THEN 'OTRO' ELSE {c} END AS {c}" for c in MODEL_CATEGORY_COLUMNS)
    + ", montoaembargar, es_cliente, fecha_banco FROM filled) "
    "SELECT id, identificacion, ciudad, entidad_remitente, tipo_embargo, estado_embargo, montoaembargar, es_cliente, "
    "fecha_banco, CAST(year(fecha_banco) AS INTEGER) AS anio, CAST(month(fecha_banco) AS INTEGER) AS mes_num, "
    "CAST(year(fecha_banco) * 12 + month(fecha_banco) AS INTEGER) AS ordinal, strftime(fecha_banco, '%Y-%m') AS mes_label, "
    "sin(2 * pi() * month(fecha_banco) / 12) AS mes_sin, cos(2 * pi() * month(fecha_banco) / 12) AS mes_cos "
    "FROM collapsed WHERE fecha_banco IS NOT NULL"
)


def split_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per distinct month label, flagged well-formed or junk."""
    return reports.split_valid_months(cleaning.normalize_categories(notices(spark, data_dir)))


SPLIT_VALID_MONTHS_SQL = (
    f"WITH {NORMALIZED_CTE} SELECT mes, {valid_month_sql('mes')} AS valid, count(*) AS n "
    "FROM norm WHERE mes IS NOT NULL GROUP BY mes"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of the month, defendant, type, status and client columns."""
    return reports.null_profile(cleaning.normalize_categories(notices(spark, data_dir)))


NULL_PROFILE_SQL = f"WITH {NORMALIZED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"coalesce(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 0) AS pct FROM norm"
    for c in ["mes", "identificacion", "tipo_embargo", "estado_embargo", "es_cliente"]
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: rows, columns, valid and invalid month labels, month range, defendants."""
    return reports.dataset_profile(cleaning.normalize_categories(notices(spark, data_dir)))


DATASET_PROFILE_SQL = (
    f"WITH {NORMALIZED_CTE}, v AS (SELECT * FROM norm WHERE {valid_month_sql('mes')}) "
    "SELECT (SELECT count(*) FROM norm) AS rows, 23 AS columns, (SELECT count(*) FROM v) AS valid_rows, "
    "(SELECT count(*) FROM norm) - (SELECT count(*) FROM v) AS invalid_rows, "
    "CASE WHEN (SELECT count(*) FROM v) > 0 THEN (SELECT count(DISTINCT mes) FROM v) END AS months, "
    "(SELECT min(mes) FROM v) AS first_month, (SELECT max(mes) FROM v) AS last_month, "
    "CASE WHEN (SELECT count(*) FROM v) > 0 THEN (SELECT count(DISTINCT identificacion) FROM v) END AS defendants"
)
