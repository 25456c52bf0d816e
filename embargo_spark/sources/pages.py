"""A stored, sorted copy of a table that gives any page of it without sorting again.

The rows are sorted by range into parts.  A small table beside them tells how
many rows lie before each part, so a page is found in the one or two parts that
hold its rows, whatever its number and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PLACE_BITS = 33


def write_pages(df: DataFrame, order: list[str], path: str) -> None:
    """Replace the sorted copy at ``path``; rows are ordered by ``order``, nulls first."""
    # The last key tells equal rows apart, so that they can lie in several parts.
    keys = [*order, "_tie"]
    rows = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_place", _PLACE_BITS).cast("int"))
    placed.write.mode("overwrite").partitionBy("_part").parquet(f"{path}/rows")
    sizes = df.sparkSession.read.schema("_part int").parquet(f"{path}/rows").groupBy("_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    sizes.select("_part", before.alias("before"), "n").coalesce(1).write.mode("overwrite").parquet(f"{path}/parts")


def _numbered(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``row_number``, from 1 over the whole table; ``parts`` has one row per part."""
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return rows.join(parts, "_part").withColumn("row_number", F.col("before") + place + 1).drop("_part", "_place", "before", "n")


def _open(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.schema(f"{schema}, _place long, _part int").parquet(f"{path}/rows"), spark.read.schema("_part int, before long, n long").parquet(f"{path}/parts")


def read_pages(spark: SparkSession, path: str, schema: str, size: int = 100) -> DataFrame:
    """All rows, whose columns ``schema`` lists, with their ``row_number`` and ``page``."""
    rows = _numbered(*_open(spark, path, schema))
    return rows.withColumn("page", F.ceil(F.col("row_number") / size))


def read_page(spark: SparkSession, path: str, schema: str, page: int, size: int = 100) -> DataFrame:
    """The rows of one page, from 1, with their ``row_number``; only parts that hold some of them are read."""
    rows, parts = _open(spark, path, schema)
    first, last = (page - 1) * size, page * size
    held = parts.filter((F.col("before") < last) & (F.col("before") + F.col("n") > first))
    wanted = [r["_part"] for r in held.select("_part").collect()]
    return _numbered(rows.filter(F.col("_part").isin(wanted)), held).filter(F.col("row_number").between(first + 1, last))
