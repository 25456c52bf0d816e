"""Consolidate extract lines that arrive as files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embargo_spark.operators.cleaning import RARE_RULE_COLUMNS, collapse_rare, typed_fields
from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.session import read_existing
from embargo_spark.sources.extracts import parse_rows
from embargo_spark.sources.notices import read_notices, write_notices

LINE_SCHEMA = "file_id bigint, line_no int, raw binary"


def start(spark: SparkSession, landing: str, state: str, files_per_batch: int = 100) -> StreamingQuery:
    """Start consolidating extract-line files of ``landing`` (a folder or a glob of folders); processes what is there, then stops.

    Each micro-batch is parsed, repaired and typed (without the rare-value
    rule) and written to ``state/rows/batch=<id>``.  The checkpoint lives in
    ``state/checkpoint``.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_fields(parse_rows(batch)).withColumn("batch", F.lit(batch_id).cast("long"))
        (
            typed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{state}/rows")
        )

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def result(spark: SparkSession, state: str, rare_min: int = 10) -> DataFrame:
    """The consolidated notice table from every batch so far, rare values counted over all of it."""
    rows = read_existing(spark, f"{state}/rows", f"{NOTICE_DDL}, batch long")
    if rows is None:
        return spark.createDataFrame([], NOTICE_DDL)
    return collapse_rare(rows.select(*NOTICE_COLUMNS), RARE_RULE_COLUMNS, rare_min, count_nulls=True)


def run(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Consolidate everything in ``landing`` (resuming from ``state``) and write the notice table."""
    query = start(spark, landing, state)
    query.awaitTermination()
    write_notices(result(spark, state), f"{state}/notices")
    return read_notices(spark, f"{state}/notices")
