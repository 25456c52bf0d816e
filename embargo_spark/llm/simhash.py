"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

A fingerprint takes each of its 64 bits from the majority of the shingles'
XXH64 hashes.  Two fingerprints within ``radius`` bits agree exactly in at least
two of ``radius + 2`` bit blocks, so only fingerprints that share the bits of
some pair of blocks meet.  Inside such a bucket all pairs are compared exactly:
fingerprints are sorted by population count and cut into tiles, tile pairs whose
counts differ by more than the radius are skipped, and the others go through
exclusive-or and a bit count in numpy.  A bucket reports one chain of links per
group it finds rather than every pair.  Buckets over ``BUCKET_ROWS`` are dealt
out to several tasks as pairs of slices, which again skip by population count.

Odd input: null and wordless texts have fingerprint zero and are linked like any
other; texts shorter than a shingle are hashed whole; repeated rows and equal
texts share a component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.llm.components import connected_components
from embargo_spark.session import stored

SHINGLE = 3
RADIUS = 3
TILE = 1024
BUCKET_ROWS = 20_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; upper-case A-Z count as lower case."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at : at + 65_536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(run, "id long, fingerprint long")


def near_links(values: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs of distinct unsigned fingerprints; returns links that join each group found.

    Every fingerprint is linked to the first one within the radius in each tile
    that precedes it or holds it, which connects exactly what all pairs connect.
    """
    pops = np.bitwise_count(values)
    order = np.argsort(pops, kind="stable")
    values, pops = values[order], pops[order].astype(np.int16)
    a, b = [], []
    for i in range(0, len(values), tile):
        left = values[i : i + tile]
        for j in range(i, len(values), tile):
            if pops[j] - pops[min(i + tile, len(values)) - 1] > radius:
                break
            right = values[j : j + tile]
            near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
            if i == j:
                near = np.triu(near, 1)
            x, y = np.nonzero(near)
            if len(x):
                x, y = _forest(x, y + len(left), len(left) + len(right))
                both = np.concatenate([left, right])
                a.append(both[x])
                b.append(both[y])
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _forest(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links of an ``n``-node graph by one link from each node to its group's lowest node."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = np.flatnonzero(low != np.arange(n))
    return moved, low[moved]


def _block_masks(radius: int) -> list[int]:
    """Bit masks of every pair of the ``radius + 2`` blocks that 64 bits are cut into."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]


def fingerprint_links(values: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``values`` that connect all within the radius."""
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(radius))]
    bucketed = values.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.mask", "k.bits")
    sizes = bucketed.groupBy("mask", "bits").count()
    sizes = sizes.filter("count > 1").withColumn("slices", F.ceil(F.col("count") / bucket_rows).cast("int"))
    rows = bucketed.join(sizes, ["mask", "bits"])
    slot = F.bit_count("fingerprint") * F.col("slices") + F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    low, high = (F.bit_count("fingerprint") - radius) * F.col("slices"), (F.bit_count("fingerprint") + radius + 1) * F.col("slices") - 1
    met = F.when(F.col("slices") == 1, F.array(F.lit(0))).otherwise(F.sequence(low.cast("int"), high.cast("int")))
    rows = rows.withColumn("slot", F.when(F.col("slices") == 1, 0).otherwise(slot).cast("int")).withColumn("met", F.explode(met))
    rows = rows.select("fingerprint", "mask", "bits", F.least("slot", "met").alias("s"), F.greatest("slot", "met").alias("t"))
    parted = rows.repartition("mask", "bits", "s", "t").sortWithinPartitions("mask", "bits", "s", "t")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["mask", "bits", "s", "t"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            yield _compare(held["fingerprint"].to_numpy()[: starts[-1]], starts, radius)
            held = held.iloc[starts[-1] :]
        if held is not None:
            yield _compare(held["fingerprint"].to_numpy(), np.array([0, len(held)]), radius)

    return parted.mapInPandas(run, "a long, b long").distinct()


def _compare(values: np.ndarray, starts: np.ndarray, radius: int) -> pd.DataFrame:
    """Links inside each of the buckets that begin at ``starts``."""
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    values = values.view(np.uint64)
    sizes = np.diff(starts)
    pairs = starts[:-1][sizes == 2]
    near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius if len(pairs) else np.zeros(0, bool)
    a.append(values[pairs[near]])
    b.append(values[pairs[near] + 1])
    for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        x, y = near_links(values[at : at + n], radius)
        a.append(x)
        b.append(y)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(id, fingerprint, component) of every row; a component is named by its smallest id."""
    marked = stored(fingerprints(docs, id, text, shingle), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(marked.select("fingerprint").distinct(), radius))
    named = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    lowest = named.groupBy("group").agg(F.min("first").alias("component"))
    names = named.join(lowest, "group").select("fingerprint", "component")
    return marked.join(names, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near duplicates, in the columns of ``docs``.

    Rows are numbered first, so null and repeated ids need no special care.
    """
    names = docs.columns
    held = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc")), "deduplication_input")
    groups = near_duplicates(held.select("_row", F.col(f"_doc.{text}").alias("_text")), "_row", "_text", shingle, radius)
    copies = groups.filter("id != component").select(F.col("id").alias("_row"))
    return held.join(copies, "_row", "left_anti").select(*[F.col(f"_doc.`{c}`").alias(c) for c in names])
