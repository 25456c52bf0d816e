"""The five stored result tables: backtests, forecasts and the class report, as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESULT_SCHEMAS = {
    "predicciones_oficios_validacion": "mes string, real_oficios bigint, pred_oficios double",
    "predicciones_demandados_validacion": "mes string, real_demandados bigint, pred_demandados double",
    "predicciones_oficios_futuro": (
        "mes string, pred_oficios double, limite_inferior double, limite_superior double, "
        "nivel_confianza string, horizonte_meses int"
    ),
    "predicciones_demandados_futuro": (
        "mes string, pred_demandados double, limite_inferior double, limite_superior double, "
        "nivel_confianza string, horizonte_meses int"
    ),
    "resultados_clasificaciones": (
        "modelo string, clase string, precision double, recall double, f1 double, soporte bigint, "
        "matriz_confusion string, clases_matriz string"
    ),
}

_CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_result(df: DataFrame, path: str) -> None:
    """Replace one result table at ``path`` as CSV with a header (header-only when empty).

    Result tables hold one row per month, horizon or class, so one file each.
    """
    df.coalesce(1).write.mode("overwrite").options(**_CSV).csv(path)


def read_result(spark: SparkSession, path: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """Read one result table back with its schema; a prediction table of many series begins with their ``keys``."""
    named = [f"{k} string" for k in keys or [] if name.startswith("predicciones_")]
    return spark.read.schema(", ".join([*named, RESULT_SCHEMAS[name]])).options(**_CSV).csv(path)


def write_results(tables: dict[str, DataFrame], folder: str) -> None:
    """Write every result table below ``folder``, one sub-folder per name."""
    for name, df in tables.items():
        write_result(df, f"{folder.rstrip('/')}/{name}")


def read_results(spark: SparkSession, folder: str, keys: list[str] | None = None) -> dict[str, DataFrame]:
    """Read every result table below ``folder``."""
    return {name: read_result(spark, f"{folder.rstrip('/')}/{name}", name, keys) for name in RESULT_SCHEMAS}
