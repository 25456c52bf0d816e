"""A stored notice table that merges further deliveries by notice id.

A notice that banks send again comes with the same id.  Only the row delivered
last counts, so merging any files in any order, also repeatedly, ends with the
same table.  Every merge writes the whole table to a folder of its own and then
names that folder in a small list; an interrupted merge leaves the last one valid.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_DDL
from embargo_spark.session import read_existing, stored

DELIVERY = "struct<unlisted:boolean,received_at:timestamp_ntz,file_id:bigint,line_no:int>"
TABLE_DDL = f"{NOTICE_DDL}, merge_key string, delivery {DELIVERY}"
VERSIONS_DDL = "version bigint, folder string"


def merge_key() -> Column:
    """What makes rows the same notice: the exact id, or the row's own place where there is none."""
    place = F.concat_ws(":", F.lit("line"), "file_id", "line_no")
    return F.coalesce(F.concat(F.lit("id:"), F.col("id")), place)


def delivered(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows with (file_id, line_no) as table rows: their key, and their place in the order of delivery.

    Files are ordered by arrival, then number; those missing from ``files`` come last.
    """
    known = files.select("file_id", F.col("received_at").cast("timestamp_ntz").alias("_at"))
    order = F.struct(F.col("_at").isNull().alias("unlisted"), F.col("_at").alias("received_at"), "file_id", "line_no")
    return rows.join(known, "file_id", "left").select(*NOTICE_COLUMNS, merge_key().alias("merge_key"), order.cast(DELIVERY).alias("delivery"))


def latest(rows: DataFrame) -> DataFrame:
    """The row delivered last of every key.

    The last delivery is found on the two narrow columns, with partial results
    before the shuffle, so an id that recurs without end is no hot partition.
    """
    last = rows.groupBy("merge_key").agg(F.max("delivery").alias("delivery"))
    return rows.join(last, ["merge_key", "delivery"], "left_semi").dropDuplicates(["merge_key", "delivery"])


def read_merged(spark: SparkSession, table: str) -> DataFrame | None:
    """The merged table with its keys, or None before the first merge."""
    versions = read_existing(spark, f"{table}/versions", VERSIONS_DDL)
    newest = versions and versions.orderBy(F.col("version").desc()).first()
    return spark.read.schema(TABLE_DDL).parquet(f"{table}/{newest['folder']}") if newest else None


def merge(rows: DataFrame, table: str) -> DataFrame:
    """Merge rows of ``delivered`` into the stored ``table`` and return its notices, one per id.

    Rows that are not newer than the stored ones change nothing; if none is, no
    new version is written.  Stored rows without news stay where they are: the
    keys that changed are taken out by an anti join and their new rows added.
    """
    spark = rows.sparkSession
    new = latest(stored(rows, "merge_rows"))
    now = read_merged(spark, table)
    version = 1
    if now is not None:
        held = now.select("merge_key", F.col("delivery").alias("_held"))
        new = new.join(held, "merge_key", "left").filter(F.col("_held").isNull() | (F.col("delivery") > F.col("_held"))).drop("_held")
        new = stored(new, "merge_news")
        if new.isEmpty():
            return now.select(*NOTICE_COLUMNS)
        version += spark.read.schema(VERSIONS_DDL).parquet(f"{table}/versions").agg(F.max("version")).first()[0]
        new = now.join(new.select("merge_key"), "merge_key", "left_anti").unionByName(new)
    folder = f"v{version}-{uuid.uuid4().hex}"
    new.select(*NOTICE_COLUMNS, "merge_key", "delivery").write.parquet(f"{table}/{folder}")
    spark.createDataFrame([(version, folder)], VERSIONS_DDL).coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return read_merged(spark, table).select(*NOTICE_COLUMNS)
