"""Mix sources to target weights: exact word quotas, dealt out to shards by a splitting tree.

Each source's documents are laid end to end in an order fixed by a hash, and the
mix takes the first ``target`` words of that stream, passing over it again where
the target exceeds the source.  A source thus meets its target to the word; only
the document at the end of its quota is taken in part.

The taken stream of each source is cut into blocks of about ``block_words``.  A
binary tree over the output shards splits the exact block quotas: at each node a
multivariate hypergeometric draw says how many of each source's blocks go left.
Draws are seeded by node, so every task walks the same tree without a table of
all shards.  A keyed permutation of a source's blocks decides which blocks those
are, and ``place`` orders the documents of a shard at random.

As the order is that of a hash, each document finds its passes and its block from
its own hash and a few numbers of its source: where the last pass ends, and how
many words the source has.  Texts therefore move once per draw, to their shard.

The list of sources with their sizes is kept in the driver: a mixture has a
weight for each source, so there are few (up to about a million).

Odd input: a null text has size 0, a null source is one source, listed last;
repeated rows are documents of their own; documents without words are never
taken; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from embargo_spark.session import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 16_384
SHARD_BLOCKS = 256
BUCKET_ROWS = 4_000
SEED = 11


def word_count(text: F.Column) -> F.Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: float = MAX_PASSES) -> np.ndarray:
    """Split ``share`` of all sizes by weight, none above ``max_passes`` times its own size."""
    size = np.asarray(sizes, float)
    weight = np.resize(np.asarray(weights, float), len(size))
    target, free, left = np.zeros(len(size)), np.ones(len(size), bool), share * size.sum()
    while free.any():
        part = np.where(free, left * weight / weight[free].sum(), 0)
        over = free & (part > max_passes * size)
        if not over.any():
            target[free] = part[free]
            break
        target[over] = max_passes * size[over]
        left -= target[over].sum()
        free &= ~over
    return target


def shard_of(quotas: np.ndarray, shards: int, source: np.ndarray, position: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Shard of the block at ``position`` (permuted, from 0) of each ``source``, by descending the splitting tree."""
    out = np.zeros(len(source), np.int32)
    todo = [(0, shards, quotas, np.arange(len(source)), position)]
    while todo:
        low, high, quota, rows, at = todo.pop()
        if high - low == 1 or not len(rows):
            out[rows] = low
            continue
        middle = (low + high) // 2
        take = int(quota.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quota, take, method="marginals")
        left = at < draw[source[rows]]
        todo.append((low, middle, draw, rows[left], at[left]))
        todo.append((middle, high, quota - draw, rows[~left], at[~left] - draw[source[rows[~left]]]))
    return out


def _permutation(blocks: int, seed: int) -> tuple[int, int]:
    """Multiplier and shift of a permutation of ``range(blocks)``."""
    rng = np.random.default_rng([seed, blocks])
    factor = int(rng.integers(1, max(2, min(blocks, 2**31))))
    while math.gcd(factor, blocks) > 1:
        factor += 1
    return factor, int(rng.integers(0, max(1, blocks)))


def _numbered(id: str, source: str, text: str) -> list[Column]:
    """What a document's share depends on: row, id, source, size and place in the source's stream."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(id), F.col(text)), 1)
    return [
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
        F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"), place.alias("place"),
    ]


def _ends(sized: DataFrame, quotas: DataFrame) -> dict[int, Row]:
    """Per source number, the document at which its last pass ends: place, row and the words it still gives.

    Running totals are taken over buckets of the stream, then inside the one
    bucket of each source that holds the end, so no task orders a whole source.
    """
    rows = sized.join(quotas, F.col("source").eqNullSafe(F.col("of_source")))
    rows = rows.withColumn("bucket", F.expr("(shiftrightunsigned(place, 31) * buckets) div 4294967296"))
    sums = rows.groupBy("number", "bucket", "rest").agg(F.sum("size").alias("held"))
    sums = sums.withColumn("base", F.sum("held").over(Window.partitionBy("number").orderBy("bucket")) - F.col("held"))
    last = sums.filter("base <= rest and rest < base + held").select("number", "bucket", "base")
    inside = F.sum("size").over(Window.partitionBy("number").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.join(last, ["number", "bucket"]).withColumn("before", F.col("base") + inside - F.col("size"))
    found = rows.filter("before <= rest and rest < before + size").select("number", "place", "row", (F.col("rest") - F.col("before")).alias("words"))
    return {r["number"]: r for r in found.collect()}


def _deal(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
) -> Callable[[DataFrame], DataFrame]:
    """Fix the mix of the documents ``sized``; the result gives rows with their columns one row per pass.

    It adds source_size, target, pass, words (null if not taken) and shard.
    """
    spark = sized.sparkSession
    known = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("size")).collect()
    known = sorted(known, key=lambda r: (r["source"] is None, r["source"] or ""))
    target = targets([r["size"] for r in known], weights, share, max_passes)
    blocks = np.array([-(-int(t) // block_words) for t in target], np.int64)
    shards = max(1, -(-int(blocks.sum()) // shard_blocks))
    turns = [_permutation(max(1, int(n)), SEED + i) for i, n in enumerate(blocks)]
    passes = [divmod(int(t), max(1, r["size"])) for r, t in zip(known, target, strict=True)]

    ends = _ends(sized, spark.createDataFrame(
        [(i, r["source"], rest, -(-r["docs"] // BUCKET_ROWS)) for i, (r, (_, rest)) in enumerate(zip(known, passes, strict=True))],
        "number int, of_source string, rest long, buckets long",
    ))
    plan = spark.createDataFrame(
        [
            (i, r["source"], r["size"], float(t), full, *((e["place"], e["row"], e["words"]) if (e := ends.get(i)) else (-1, -1, 0)))
            for i, (r, t, (full, _)) in enumerate(zip(known, target, passes, strict=True))
        ],
        "number int, of_source string, source_size long, target double, full int, end_place long, end_row long, end_words long",
    )

    @F.pandas_udf("int")
    def shard(number: pd.Series, block: pd.Series) -> pd.Series:
        which = number.to_numpy()
        most = np.maximum(1, blocks[which])
        at = np.minimum(block.to_numpy(), most - 1)
        moved = [(turns[n][0] * int(b) + turns[n][1]) % int(m) for n, b, m in zip(which, at, most, strict=True)]
        return pd.Series(shard_of(blocks, shards, which, np.array(moved, np.int64)))

    # The part of the stream before a document, as its place among all hashes.
    begin = (F.col("pass") + F.col("place") / F.lit(2.0**63)) * F.col("source_size")
    last = F.expr("case when place < end_place or (place = end_place and row < end_row) then size when place = end_place and row = end_row then end_words end")
    words = F.when(F.col("pass") < F.col("full"), F.col("size")).otherwise(last)

    def deal(rows: DataFrame) -> DataFrame:
        rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("full")))).withColumn("words", F.when(words > 0, words))
        rows = rows.filter(F.col("words").isNotNull() | (F.col("pass") == 0))
        rows = rows.withColumn("shard", shard("number", F.floor(begin / block_words).cast("long")))
        rows = rows.withColumn("shard", F.when(F.col("words").isNotNull(), F.col("shard")))
        return rows.drop("number", "of_source", "full", "end_place", "end_row", "end_words")

    return deal


def draws(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", **settings: float) -> DataFrame:
    """One row per document and pass over it that the mix takes, or one with null ``words`` if it takes none.

    Columns: row (a number of the document's row), id, source, size, source_size,
    target, pass (from 0), words, shard, place (orders a shard at random).
    """
    sized = stored(docs.select(*_numbered(id, source, text)), "document_sizes")
    dealt = _deal(sized, **settings)(sized)
    return dealt.select("row", "id", "source", "size", "source_size", "target", "pass", "words", "shard", F.xxhash64("place", "pass").alias("place"))


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", chars: str = "n_chars", **settings: float) -> DataFrame:
    """The mixed documents in the columns of ``docs``, each shard's in random order in one partition.

    A document taken twice appears twice; one taken in part keeps its first words.
    ``docs`` is read twice, so store it first if it is costly.
    """
    names = docs.columns
    numbered = _numbered(id, source, text)
    deal = _deal(stored(docs.select(*numbered), "document_sizes"), **settings)
    rows = deal(docs.select(*numbered, F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"))).filter(F.col("words").isNotNull())
    rows = rows.select("_doc", "size", "words", "shard", F.xxhash64("place", "pass").alias("place"))
    rows = rows.repartition("shard").sortWithinPartitions("shard", "place")
    whole = F.col("words") == F.col("size")
    spaced = F.regexp_extract_all(F.col(f"_doc.{text}"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(spaced, F.lit(1), F.col("words").cast("int")), "")
    rows = rows.withColumn("_text", F.when(whole, F.col(f"_doc.{text}")).otherwise(part))
    new = {text: F.col("_text")}
    if chars in names:
        new[chars] = F.when(whole, F.col(f"_doc.{chars}")).otherwise(F.length("_text")).cast(docs.schema[chars].dataType)
    return rows.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in names])
