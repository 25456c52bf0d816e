"""Cleaning of the notice table: categories, rare values, report and model views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.functions.calendar import calendar_features
from embargo_spark.functions.text import category, empty_to_null
from embargo_spark.functions.values import client_flag, coerce_amount, parse_timestamp
from embargo_spark.schema import (
    CATEGORY_COLUMNS,
    MODEL_CATEGORY_COLUMNS,
    NOTICE_COLUMNS,
    OTHER,
    REPORT_COLUMNS,
)
from embargo_spark.session import stored


def normalize_categories(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim and upper-case the category columns; empty, NAN, NONE and NULL become null.

    Idempotent.  Other columns, including the officer name, are left as they are.
    """
    targets = set(cols or CATEGORY_COLUMNS)
    return df.select(
        *[category(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def fill_categories(df: DataFrame, cols: list[str] | None = None, other: str = OTHER) -> DataFrame:
    """Missing values of the model categories become ``other``."""
    return df.fillna(other, subset=cols or MODEL_CATEGORY_COLUMNS)


def collapse_rare(
    df: DataFrame,
    cols: list[str] | None = None,
    min_freq: int = 10,
    other: str = OTHER,
    count_nulls: bool = False,
) -> DataFrame:
    """Values seen on fewer than ``min_freq`` rows become ``other``.

    Frequencies count every row of ``df``.  With ``count_nulls`` false, nulls
    stay null and are not counted; with it true, null is one more value and a
    rare null becomes ``other`` too.

    All columns are counted in one pass: the columns are unpivoted to
    (column, value) pairs and counted with a partial (map-side) aggregation,
    so a dominant value costs one counter per task, not a hot shuffle
    partition.  The frequent values are stored as a small table, so Spark
    knows its size before it plans the joins: while the table is below the
    broadcast limit, the rows of ``df`` stay where they are.
    """
    cols = cols or MODEL_CATEGORY_COLUMNS
    long = df.select(*cols).unpivot([], cols, "_column", "_value")
    counts = long.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    frequent = stored(counts.filter(F.col("_n") >= min_freq), "frequent_values")
    out = df
    for c in cols:
        lookup = frequent.filter(F.col("_column") == c).select(
            F.col("_value").alias(f"_v_{c}"), F.lit(True).alias(f"_f_{c}")
        )
        out = out.join(lookup, out[c].eqNullSafe(lookup[f"_v_{c}"]), "left")
    kept = []
    for c in df.columns:
        if c in cols:
            keep = F.col(f"_f_{c}").isNotNull()
            if not count_nulls:
                keep = keep | F.col(c).isNull()
            kept.append(F.when(keep, F.col(c)).otherwise(F.lit(other)).alias(c))
        else:
            kept.append(F.col(c))
    return out.select(*kept)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows null in any of ``cols``."""
    return df.dropna(how="any", subset=cols)


def report_view(notices: DataFrame) -> DataFrame:
    """Notices ready for reports: normalised categories, the ten report columns present."""
    return drop_incomplete(normalize_categories(notices), REPORT_COLUMNS)


MODEL_VIEW_COLUMNS = [
    "id", "identificacion", "ciudad", "entidad_remitente", "tipo_embargo",
    "estado_embargo", "montoaembargar", "es_cliente", "fecha_banco", "anio",
    "mes_num", "ordinal", "mes_label", "mes_sin", "mes_cos",
]


def model_view(notices: DataFrame, min_freq: int = 10) -> DataFrame:
    """Notices ready for models.

    Categories are normalised, missing model categories become OTRO, values
    on fewer than ``min_freq`` rows (undated rows counted) become OTRO, then
    undated rows are dropped and calendar features of the bank date added.
    """
    slim = normalize_categories(
        notices.select(
            "id", "identificacion", *MODEL_CATEGORY_COLUMNS, "montoaembargar",
            "es_cliente", "fecha_banco",
        ),
        MODEL_CATEGORY_COLUMNS,
    )
    filled = fill_categories(slim)
    collapsed = collapse_rare(filled, MODEL_CATEGORY_COLUMNS, min_freq)
    dated = collapsed.filter(F.col("fecha_banco").isNotNull())
    return calendar_features(dated, "fecha_banco").select(*MODEL_VIEW_COLUMNS)


def typed_fields(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, cleaned notices from 23 repaired text fields per extract row.

    Amounts, client flags and dates are parsed; the nine categories are
    normalised; other empty fields become null.  No whole-table rule is
    applied, so batches of rows can be typed independently.  ``keep`` names
    further columns of ``rows`` to carry along.
    """

    def typed(c: str):
        col = F.col(c)
        if c == "montoaembargar":
            return coerce_amount(col).alias(c)
        if c == "es_cliente":
            return client_flag(col).alias(c)
        if c in ("fecha_banco", "fecha_oficio"):
            return parse_timestamp(col).alias(c)
        if c in CATEGORY_COLUMNS:
            return category(col).alias(c)
        return empty_to_null(col).alias(c)

    return rows.select(*(keep or []), *[typed(c) for c in NOTICE_COLUMNS])


RARE_RULE_COLUMNS = ["tipo_embargo", "estado_embargo"]


def typed_notices(rows: DataFrame, rare_min: int = 10) -> DataFrame:
    """``typed_fields`` plus the whole-table rule: type and status values
    (null counted as a value) seen on fewer than ``rare_min`` rows become OTRO."""
    return collapse_rare(typed_fields(rows), RARE_RULE_COLUMNS, rare_min, count_nulls=True)
