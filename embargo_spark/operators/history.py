"""The statuses of every notice over time, kept in a stored table that takes in further deliveries.

The table holds, for each delivered file, the last status it gave each notice.
A file replaces only its own rows, so files can be merged in any order and
again.  The periods of a status follow from all files of a notice together.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embargo_spark.functions.categories import canonical_status
from embargo_spark.functions.text import category
from embargo_spark.session import read_existing

HISTORY_DDL = "id string, status string, received_at timestamp_ntz, file_id bigint"


def merge(rows: DataFrame, files: DataFrame, table: str) -> None:
    """Add delivered rows to the stored ``table``; rows without an id or of files without a known arrival are left out."""
    raw = F.col("estado_embargo")
    named = rows.filter(F.col("id").isNotNull()).select("id", "file_id", "line_no", F.coalesce(canonical_status(raw), category(raw)).alias("status"))
    last = named.groupBy("id", "file_id").agg(F.max_by("status", "line_no").alias("status"))
    arrived = files.select("file_id", F.col("received_at").cast("timestamp_ntz").alias("received_at")).filter("received_at is not null")
    dated = last.join(arrived, "file_id").select("id", "status", "received_at", "file_id")
    dated.hint("rebalance", "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(table)


def periods(spark: SparkSession, table: str) -> DataFrame:
    """(id, status, valid_from, valid_to): how long each status of a notice held; its last one has no end.

    Of files that arrived at the same time, the one with the highest number counts.
    """
    given = read_existing(spark, table, HISTORY_DDL)
    if given is None:
        given = spark.createDataFrame([], HISTORY_DDL)
    given = given.groupBy("id", "received_at").agg(F.max_by("status", "file_id").alias("status"))
    order = Window.partitionBy("id").orderBy("received_at")
    # The row's number tells an id's first status from one that follows a null.
    marked = given.withColumn("_new", (F.row_number().over(order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(order)))
    runs = marked.filter("_new").withColumnRenamed("received_at", "valid_from")
    return runs.select("id", "status", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"))


def statuses_at(history: DataFrame, at: datetime.datetime) -> DataFrame:
    """(id, status) of every notice known at a given time, from a table of ``periods``."""
    held = (F.col("valid_from") <= F.lit(at).cast("timestamp_ntz")) & F.coalesce(F.col("valid_to") > F.lit(at).cast("timestamp_ntz"), F.lit(True))
    return history.filter(held).select("id", "status")
