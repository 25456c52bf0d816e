"""A stored copy of a table prepared for text search, and an index that names the files to read.

Rows are written sorted by defendant, so that a name or an id stands in few
files.  Beside them lies a table of every piece of three letters and the files
whose searched columns hold it.  A term can only stand in files that hold all of
its pieces; only those are read, and every row in them is still compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.functions.text import any_contains

PIECE = 3
#: Rows per stored file: what a search that finds one row has to read.
ROWS_PER_FILE = 200_000


def _pieces(text: Column) -> Column:
    """Every run of three characters of a text that has at least so many."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - (PIECE - 1)), lambda i: F.substring(text, i, F.lit(PIECE)))


def write_index(df: DataFrame, columns: list[str], order: list[str], path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the searchable copy at ``path``; ``columns`` are searched, rows lie sorted by ``order``."""
    # The last key tells equal rows apart, so that a value with very many rows can lie in several files.
    keys = [*order, "_tie"]
    rows = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    rows.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/rows")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    texts = stored.select(F.col("_metadata.file_name").alias("file"), F.explode(F.array(*[F.lower(c) for c in columns])).alias("text"))
    # Most values recur in a file, so they are cut into pieces once.
    texts = texts.filter(F.length("text") >= PIECE).distinct()
    pieces = texts.select(F.explode(_pieces(F.col("text"))).alias("piece"), "file").distinct()
    pieces.repartitionByRange("piece", "file").sortWithinPartitions("piece", "file").write.mode("overwrite").parquet(f"{path}/pieces")


def files_to_read(spark: SparkSession, path: str, terms: list[str]) -> list[str]:
    """Names of the stored files that hold every piece of at least one of ``terms``."""
    wanted = [sorted({t[i : i + PIECE] for i in range(len(t) - PIECE + 1)}) for t in (term.lower() for term in terms)]
    pieces = spark.read.schema("piece string, file string").parquet(f"{path}/pieces")
    found = pieces.filter(F.col("piece").isin(sorted({p for w in wanted for p in w}))).groupBy("file").agg(F.collect_set("piece").alias("held"))
    whole = F.array(*[F.size(F.array_except(F.array(*map(F.lit, w)), "held")) == 0 for w in wanted])
    return sorted(r["file"] for r in found.filter(F.array_contains(whole, True)).select("file").collect())


def search(spark: SparkSession, path: str, schema: str, columns: list[str], terms: list[str]) -> DataFrame:
    """``term`` and the row's columns, which ``schema`` lists, for every stored row and term that stands in one of ``columns``.

    Terms are literal and case-blind.  A term listed twice counts once; one of
    fewer than three characters restricts nothing, so it comes with every row.
    """
    terms = list(dict.fromkeys(terms))
    short = [t for t in terms if len(t) < PIECE]
    names = [] if short or not terms else files_to_read(spark, path, terms)
    places = [f"{path}/rows/{n}" for n in names] or [f"{path}/rows"]
    rows = spark.read.schema(schema).parquet(*places)
    if not names and not short:
        rows = rows.filter(F.lit(False))
    hits = [F.when(F.lit(t in short) | any_contains(columns, t), F.lit(t)) for t in terms]
    found = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
    return rows.select(F.explode(found).alias("term"), "*")
