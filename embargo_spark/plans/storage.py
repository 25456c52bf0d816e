"""Storage and export jobs: the partitioned notice table, CSV and JSON exports, result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.operators.cleaning import report_view
from embargo_spark.plans import classification, forecasts, ingest, series
from embargo_spark.schema import NOTICE_COLUMNS
from embargo_spark.session import read_table, table_folder, table_path, work_path
from embargo_spark.sources import exports
from embargo_spark.sources.notices import read_notices, write_notices
from embargo_spark.sources.results import read_result, read_results, write_result, write_results


def store_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notice table partitioned by month label, replacing any copy, and read it back typed."""
    path = table_folder(spark, "stored_notices", data_dir)
    write_notices(read_table(spark, data_dir, "notices"), path)
    return read_notices(spark, path)


def export_notices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report view as UTF-8 CSV; one row of rows and columns written."""
    rows = report_view(read_table(spark, data_dir, "notices")).select(*NOTICE_COLUMNS)
    return exports.export_csv(rows, work_path(spark, "export_csv"))


def export_notices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report view as JSON Lines; one row of rows and columns written."""
    rows = report_view(read_table(spark, data_dir, "notices")).select(*NOTICE_COLUMNS)
    return exports.export_json(rows, work_path(spark, "export_json"))


def result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five result tables, with model-free stand-ins for the fitted models."""
    nb = series.naive_backtest(spark, data_dir)
    return {
        "predicciones_oficios_validacion": nb.select("mes", "real_oficios", "pred_oficios"),
        "predicciones_demandados_validacion": nb.select("mes", "real_demandados", "pred_demandados"),
        "predicciones_oficios_futuro": forecasts.persistence_forecast(spark, data_dir, "oficios"),
        "predicciones_demandados_futuro": forecasts.persistence_forecast(spark, data_dir, "demandados"),
        "resultados_clasificaciones": classification.pack_matrix(spark, data_dir),
    }


def store_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five result tables as CSV with headers, read them back, report rows and columns."""
    folder = work_path(spark, "results")
    counts = []
    for name, df in result_tables(spark, data_dir).items():
        path = f"{folder}/{name}"
        write_result(df, path)
        back = read_result(spark, path, name)
        counts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"), F.lit(len(back.columns)).alias("columns"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def train_and_predict(spark: SparkSession, data_dir: str, horizon: int = 12, key: dict | None = None) -> DataFrame:
    """Fit all models and replace the five result tables in one folder; returns their rows.

    ``tabla`` names the table of a row, ``real`` and ``pred`` hold its actual and
    predicted figures, and columns that the table lacks are null.  A ``key``, such
    as ``series.bank_key()``, gives backtests and forecasts for each of its series.
    """
    keys = list(key or {})
    tables = {"resultados_clasificaciones": classification.fitted_class_reports(spark, data_dir)}
    rollup = forecasts.stored_rollup(spark, data_dir, key)
    for target in ("oficios", "demandados"):
        tables |= forecasts.fitted_tables(spark, data_dir, target, horizon, key, rollup)
    folder = table_folder(spark, "_by_".join(["fitted_results", *keys]), data_dir)
    write_results(tables, folder)
    parts = []
    for name, table in read_results(spark, folder, keys).items():
        plain = {c: c.split("_")[0] for c in table.columns if c.startswith(("real_", "pred_"))}
        parts.append(table.withColumnsRenamed(plain).withColumn("tabla", F.lit(name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        "tabla", *keys, "mes", "real", "pred", "limite_inferior", "limite_superior", "nivel_confianza", "horizonte_meses",
        "modelo", "clase", "precision", "recall", "f1", "soporte", "matriz_confusion", "clases_matriz",
    )


def extracts_to_results(
    spark: SparkSession, paths: str | list[str], out: str, frac: float = 1.0, n_per_month: int | None = None, seed: int = 42, horizon: int = 12,
) -> DataFrame:
    """From raw extract files to the consolidated notices and the fitted result tables, whose rows are returned.

    ``paths`` and the sampling options are those of ``consolidate_files``.  The
    notices are written below ``out`` under the name that all jobs read, so
    every other job can run on that folder too.
    """
    notices = ingest.consolidate_files(spark, paths, f"{out}/consolidated", frac=frac, n_per_month=n_per_month, seed=seed)
    write_notices(notices, table_path(out, "notices"))
    return train_and_predict(spark, out, horizon)
