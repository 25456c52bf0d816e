"""The stored notice table: write partitioned by month label, read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL

# Rows per output file; keeps files bounded when one month holds much of the data.
MAX_RECORDS_PER_FILE = 5_000_000


def write_notices(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the notice table at ``path``, partitioned by a copy of ``mes``.

    The label itself stays in the files, since a partition value cannot be an
    empty text.  Rows are rebalanced by month, so each month gets few files and
    adaptive execution splits large ones.
    """
    (
        df.select(*NOTICE_COLUMNS, F.col("mes").alias("month"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("month")
        .format(fmt)
        .save(path)
    )


def read_notices(spark: SparkSession, path: str, fmt: str = "parquet", months: list[str] | None = None) -> DataFrame:
    """Read the notice table with its explicit schema, columns in notice column order.

    ``months`` names the month labels wanted; only their partitions are read.
    """
    notices = spark.read.schema(f"{NOTICE_DDL}, month string").format(fmt).load(path)
    if months is not None:
        notices = notices.filter(F.col("month").isin(months))
    return notices.select(*NOTICE_COLUMNS)
