"""Ingest jobs: raw extract lines to the typed, consolidated notice table.

Full consolidation reads every line of every file in one narrow pass
(decode, split, repair, type), applies the whole-table rare-value rule and
writes the table.  Incremental consolidation takes files in arrival order
in batches, keeps a ledger of consolidated files next to the table, and can
be stopped and restarted any number of times with the same final table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.values import client_flag as client_flag_expr
from embargo_spark.functions.values import coerce_amount as coerce_amount_expr
from embargo_spark.functions.values import parse_timestamp
from embargo_spark.operators import merging, validation
from embargo_spark.operators.cleaning import RARE_RULE_COLUMNS, collapse_rare, typed_fields
from embargo_spark.operators.sampling import sample_cap, sample_fraction
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.session import read_existing, read_table, stored, table_folder, work_path
from embargo_spark.sources import extracts
from embargo_spark.sources.notices import read_notices, write_notices


# Version of the stored batch rows and ledger; a change to how lines are typed
# bumps it, so a resumed run never mixes rows typed by different rules.
STATE_VERSION = 2


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored extract line."""
    return read_table(spark, data_dir, "extract_lines")


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of delivered extract files."""
    return read_table(spark, data_dir, "extract_files")


def decode_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract line decoded as UTF-8 or Latin-1, with the encoding chosen."""
    return extracts.decode_lines(lines(spark, data_dir))


def parse_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """23 repaired text fields per data row, with field count and repair kind."""
    return extracts.parse_rows(lines(spark, data_dir))


def extract_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines read, data rows, padded, folded and kept rows."""
    return extracts.ingest_audit(files(spark, data_dir), lines(spark, data_dir))


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the required notice columns its header lacks."""
    return extracts.header_audit(files(spark, data_dir), lines(spark, data_dir))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amount field of each extract row and its decimal value."""
    rows = extracts.parse_rows(lines(spark, data_dir))
    return rows.select(
        "file_id", "line_no", F.col("montoaembargar").alias("amount_text"),
        coerce_amount_expr(F.col("montoaembargar")).alias("amount"),
    )


def client_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw client field of each extract row and its 0/1 flag."""
    rows = extracts.parse_rows(lines(spark, data_dir))
    return rows.select(
        "file_id", "line_no", F.col("es_cliente").alias("flag_text"),
        client_flag_expr(F.col("es_cliente")).alias("es_cliente"),
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two raw date fields of each extract row as timestamps (null when unparseable)."""
    rows = extracts.parse_rows(lines(spark, data_dir))
    return rows.select(
        "file_id", "line_no",
        parse_timestamp(F.col("fecha_banco")).alias("fecha_banco"),
        parse_timestamp(F.col("fecha_oficio")).alias("fecha_oficio"),
    )


def consolidate(
    lines_df: DataFrame, out: str, rare_min: int = 10, frac: float = 1.0, n_per_month: int | None = None, seed: int = 42,
) -> DataFrame:
    """Consolidate extract lines into the table ``out/notices``, replacing it, and read it back.

    Lines are parsed and typed once and staged as Parquet in this run's work
    folder, from which the rare values are counted and the table is written.
    ``frac`` keeps that share of each month label's rows; ``n_per_month`` keeps
    so many at most and takes priority.  ``out/file_counts`` tells per file how
    many rows were read, padded, folded and kept.  Fails when no file yields a
    data row.
    """
    spark = lines_df.sparkSession
    staged = stored(typed_fields(extracts.parse_rows(lines_df), keep=["file_id", "repair"]), "consolidate_rows")
    if staged.isEmpty():
        raise ValueError("no extract file yields a data row")
    counts = extracts.repair_counts(staged).withColumn("kept", F.col("rows"))
    notices = collapse_rare(staged.select("file_id", *NOTICE_COLUMNS), RARE_RULE_COLUMNS, rare_min, count_nulls=True)
    if n_per_month is not None or frac < 1:
        sample = sample_fraction(notices, ["mes"], frac, seed) if n_per_month is None else sample_cap(notices, ["mes"], n_per_month, seed)
        notices = stored(sample, "consolidate_sample")
        kept = notices.groupBy("file_id").agg(F.count(F.lit(1)).alias("kept"))
        counts = counts.drop("kept").join(kept, "file_id", "left").fillna(0, ["kept"])
    counts.write.mode("overwrite").parquet(f"{out}/file_counts")
    write_notices(notices, f"{out}/notices")
    return read_notices(spark, f"{out}/notices")


def consolidate_files(spark: SparkSession, paths: str | list[str], out: str, **options: float | None) -> DataFrame:
    """Consolidate the extract files at ``paths`` (folders, paths or globs), with the options of ``consolidate``."""
    return consolidate(extracts.read_lines(spark, paths), out, **options)


def consolidate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extract files consolidated into the notice table, which every run replaces."""
    return consolidate(lines(spark, data_dir), table_folder(spark, "consolidated", data_dir))


def consolidate_incremental_into(
    lines_df: DataFrame,
    files_df: DataFrame,
    state: str,
    batch_files: int = 100,
    max_batches: int | None = None,
    rare_min: int = 10,
) -> DataFrame:
    """Consolidate files not yet recorded under ``state``, then rebuild the notice table.

    Files are taken in order of arrival, ``batch_files`` at a time.  A batch
    writes its typed rows (before the rare-value rule) into its own partition
    of ``state/rows`` and then records its files in ``state/ledger``.  Only
    batches named in the ledger count, so rows of an interrupted batch are
    ignored, whichever files the next one takes.  The rare-value rule is
    recounted over all rows when the table ``state/notices`` is rebuilt.
    ``max_batches`` stops early (as an interrupted run would).
    """
    spark = lines_df.sparkSession
    ledger_path, rows_path, table_path = f"{state}/ledger", f"{state}/rows", f"{state}/notices"
    ledger_schema = "file_id bigint, batch_key string"
    done = 0
    while max_batches is None or done < max_batches:
        ledger = read_existing(spark, ledger_path, ledger_schema)
        todo = files_df if ledger is None else files_df.join(ledger, "file_id", "left_anti")
        ids = [r["file_id"] for r in todo.orderBy("received_at", "file_id").limit(batch_files).select("file_id").collect()]
        if not ids:
            break
        key = hashlib.sha1(",".join(map(str, sorted(ids))).encode()).hexdigest()[:16]
        # Literal ids let the scan skip row groups of other files.
        typed = typed_fields(extracts.parse_rows(lines_df.filter(F.col("file_id").isin(ids))))
        (
            typed.withColumn("batch_key", F.lit(key))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_key")
            .parquet(rows_path)
        )
        spark.createDataFrame([(i, key) for i in ids], ledger_schema).write.mode("append").parquet(ledger_path)
        done += 1
    ledger = read_existing(spark, ledger_path, ledger_schema)
    rows = read_existing(spark, rows_path, f"{NOTICE_DDL}, batch_key string")
    if ledger is not None and rows is not None:
        rows = rows.join(ledger.select("batch_key").distinct(), "batch_key", "left_semi")
    if ledger is None or rows is None or rows.isEmpty():
        raise ValueError("no extract file yields a data row")
    final = collapse_rare(rows.select(*NOTICE_COLUMNS), RARE_RULE_COLUMNS, rare_min, count_nulls=True)
    write_notices(final, table_path)
    return read_notices(spark, table_path)


def consolidate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental consolidation of a data folder's extracts, resumable across runs.

    The state folder is fixed per data folder below the checkpoint root, so a
    repeated run skips files already recorded and ends with the same table.
    """
    state = table_folder(spark, f"consolidate_incremental/v{STATE_VERSION}", data_dir)
    return consolidate_incremental_into(lines(spark, data_dir), files(spark, data_dir), state)


def merge_extracts(lines_df: DataFrame, files_df: DataFrame, table: str) -> DataFrame:
    """Merge the data rows of extract lines into the stored ``table``, which keeps one current row per notice id."""
    rows = typed_fields(extracts.parse_rows(lines_df), keep=["file_id", "line_no"])
    return merging.merge(merging.delivered(rows, files_df), table)


def latest_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per notice id, so that re-sent notices are counted once.

    The table is kept per data folder below the checkpoint root; a repeated run
    merges what was delivered since and finds nothing to change otherwise.
    """
    table = table_folder(spark, f"latest_notices/v{STATE_VERSION}", data_dir)
    return merge_extracts(lines(spark, data_dir), files(spark, data_dir), table)


def quarantine_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows with unreadable dates, amounts, months or banks, set aside with the names of their faults."""
    return validation.split_rows(lines(spark, data_dir), work_path(spark, "checked_rows"))[1]
