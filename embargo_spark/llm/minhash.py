"""Near-duplicate documents by an inverted join of MinHash coordinates, confirmed on whole shingle sets.

A document is its set of distinct five-word shingles.  Equal sets count once.
Every set has ``COORDINATES`` MinHash values; two sets agree in each with a
chance equal to their similarity.  Sets are posted under the pairs (coordinate,
value) of the first ``PREFIX`` coordinates, since two sets of similarity 0.85
agree in none of ten only once in 170 million pairs.  Sets that meet in a list count
their agreements over all coordinates, one bit each; pairs whose sizes alone
rule out a link are skipped, and those with ``MIN_MATCHES`` and more are kept.

The pairs kept join the sets into families.  Only there whole sets are compared:
walking from set to set, each looks up its shingles in the family's inverted
lists, which gives its exact overlap with all sets not reached before.

Long lists and families are dealt to several tasks as pairs of slices.  Odd
input: A-Z count as lower case; a text of fewer than five words is one shingle;
null and wordless texts are linked with nothing; rows without an id never name a
component and stand alone unless linked; repeated rows share a component; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.llm.components import connected_components
from embargo_spark.llm.words import hash_ranges, hash_words, mix, split_words, text_chunks
from embargo_spark.session import stored

SHINGLE = 5
#: Least similarity of linked sets, in hundredths.
SIMILARITY = 85
COORDINATES = 128
PREFIX = 10
#: Of 128 bits, sets of similarity 0.85 agree in 118 on average and in fewer than 100 once in fifteen million pairs.
MIN_MATCHES = 100
TILE = 1024
LIST_ROWS = 20_000
FAMILY_SHINGLES = 2_000_000

_FACTORS = np.random.default_rng(13).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, end to end in order, and where each text's begin."""
    words = split_words(texts, lower=True)
    first = words.first
    n = np.diff(first)
    whole = np.flatnonzero(words.text[length - 1 :] == words.text[: max(len(words.text) - length + 1, 0)])
    short = np.flatnonzero((n > 0) & (n < length))
    starts, ends = np.append(whole, first[short]), np.append(whole + length, first[short + 1])
    of, runs = words.text[starts], hash_ranges(hash_words(words), starts, ends)
    order = np.lexsort((runs, of))
    of, runs = of[order], runs[order]
    new = np.append(True, (of[1:] != of[:-1]) | (runs[1:] != runs[:-1]))[: len(of)]
    return runs[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def _signed(texts: pa.Array) -> list[pa.Array]:
    """Size, fingerprint, prefix keys and agreement bits of every text's set."""
    shingles, cuts = shingle_sets(texts)
    n = np.diff(cuts)
    filled = np.flatnonzero(n)
    lows = np.zeros((len(n), COORDINATES), np.uint64)
    prints = np.zeros((2, len(n)), np.uint64)
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            lows[filled, k] = np.minimum.reduceat(shingles * factor, cuts[filled])
        spread = mix(shingles)
        prints[0, filled] = np.add.reduceat(spread, cuts[filled])
        prints[1, filled] = np.add.reduceat(mix(spread), cuts[filled])
    lows = mix(lows + np.arange(COORDINATES, dtype=np.uint64))
    bits = np.packbits((lows & np.uint64(1)).astype(bool), axis=1).view(np.int64)
    keys = pa.ListArray.from_arrays(np.arange(0, PREFIX * len(n) + 1, PREFIX, dtype=np.int32), pa.array(lows[:, :PREFIX].ravel().view(np.int64)))
    return [pa.array(n.astype(np.int64)), *map(pa.array, prints.view(np.int64)), keys, *[pa.array(np.ascontiguousarray(b)) for b in bits.T]]


def signatures(rows: DataFrame) -> DataFrame:
    """(row, id, n, a, b, keys, x, y) of ``rows`` (row, id, text); a and b name the set, x and y hold its bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(texts)) for c in batch.columns[:2]), *_signed(texts)], names=["row", "id", "n", "a", "b", "keys", "x", "y"],
                )

    return rows.mapInArrow(run, "row long, id long, n long, a long, b long, keys array<long>, x long, y long")


def _dealt(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Give every row of (key, row, n, ..) its places ``s``, ``t``: all rows of a key that may be linked meet in one.

    ``slices`` has (key, slices).  A key in one slice is one place.  Others are
    cut by set size, as linked sets differ little in it, and by hash.
    """
    size = F.floor(F.log("n") / -np.log(SIMILARITY / 100 - 0.01))
    n = F.col("slices")
    mine = F.when(n > 1, size * n + F.pmod(F.xxhash64("row"), n)).otherwise(0)
    met = F.when(n > 1, F.sequence((size - 1) * n, (size + 2) * n - 1)).otherwise(F.array(F.lit(0).cast("long")))
    both = rows.join(slices, "key").withColumn("_mine", mine).withColumn("_met", F.explode(met))
    both = both.withColumn("s", F.least("_mine", "_met")).withColumn("t", F.greatest("_mine", "_met")).drop("_mine", "_met", "slices")
    return both.repartition("key", "s", "t").sortWithinPartitions("key", "s", "t")


def _whole_groups(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches joined so that every (key, s, t) is whole, with the row at which each begins; ``enough`` rows are held at least."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= enough:
            table = pa.Table.from_batches(held)
            starts = _starts(table)
            if starts[-1]:
                yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).to_batches()
    if sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield table, _starts(table)


def _starts(table: pa.Table) -> np.ndarray:
    keys = [table[c].to_numpy() for c in ("key", "s", "t")]
    return np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], 0)))


def _lowest(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The lowest of ``n`` nodes that each is connected with by the links x - y."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def list_links(n: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets of a list that agree often enough; ``n`` are their sizes, ``bits`` two words each."""
    order = np.argsort(n, kind="stable")
    n, bits = n[order], bits[order]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(n), TILE):
        left, end = bits[i : i + TILE], n[min(i + TILE, len(n)) - 1]
        for j in range(i, len(n), TILE):
            if SIMILARITY * n[j] > 100 * end:
                break
            right = bits[j : j + TILE]
            apart = sum(np.bitwise_count(left[:, None, w] ^ right[None, :, w]) for w in (0, 1))
            x, y = np.nonzero(apart <= COORDINATES - MIN_MATCHES)
            low = _lowest(x, y + (j - i), j - i + len(right))
            moved = np.flatnonzero(low != np.arange(len(low)))
            a.append(order[moved + i])
            b.append(order[low[moved] + i])
    return np.concatenate(a), np.concatenate(b)


def families(sets: DataFrame) -> DataFrame:
    """(row, family) of the sets that agree in ``MIN_MATCHES`` coordinates with another, directly or through others."""
    posted = sets.select("row", "n", "x", "y", F.explode("keys").alias("key"))
    slices = posted.groupBy("key").count().filter("count > 1").select("key", F.ceil(F.col("count") / LIST_ROWS).alias("slices"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, 10_000):
            rows, n = table["row"].to_numpy(), table["n"].to_numpy()
            bits = np.stack([table["x"].to_numpy(), table["y"].to_numpy()], 1).view(np.uint64)
            ends = np.append(starts[1:], len(rows))
            two = starts[ends - starts == 2]
            near = np.bitwise_count(bits[two] ^ bits[two + 1]).sum(1) <= COORDINATES - MIN_MATCHES
            a, b = [two[near]], [two[near] + 1]
            for at, end in zip(starts, ends, strict=True):
                if end - at > 2:
                    x, y = list_links(n[at:end], bits[at:end])
                    a.append(x + at)
                    b.append(y + at)
            yield pa.RecordBatch.from_arrays([pa.array(rows[np.concatenate(a)]), pa.array(rows[np.concatenate(b)])], names=["a", "b"])

    links = _dealt(posted, slices).mapInArrow(run, "a long, b long").distinct()
    return connected_components(links).select(F.col("node").alias("row"), F.col("component").alias("family"))


def exact_groups(shingles: np.ndarray, cuts: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """The first set of each set's group, groups being joined by every pair that is ``similarity`` hundredths alike."""
    n = np.diff(cuts)
    group = np.full(len(n), -1)
    of = np.repeat(np.arange(len(n)), n)
    _, place = np.unique(shingles, return_inverse=True)
    order = np.argsort(place, kind="stable")
    shingle, member = place[order], of[order]
    left, listed = len(n), 0
    for first in range(len(n)):
        if group[first] >= 0:
            continue
        group[first], todo = first, [first]
        left -= 1
        while todo and left:
            if not listed or left < listed // 2:
                # Sets already reached leave the lists.
                open_ = group[member] < 0
                shingle, member, listed = shingle[open_], member[open_], left
                begin = np.searchsorted(shingle, np.arange(place.max() + 2)) if len(place) else np.zeros(1, np.int64)
            now = todo.pop()
            mine = place[cuts[now] : cuts[now + 1]]
            count = begin[mine + 1] - begin[mine]
            at = np.repeat(begin[mine] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            met, common = np.unique(member[at], return_counts=True)
            near = met[(100 * common >= similarity * (n[now] + n[met] - common)) & (group[met] < 0)]
            group[near] = first
            left -= len(near)
            todo.extend(near.tolist())
    return group


def exact_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets of ``members`` (row, family, n, text) that are alike enough."""
    total = members.groupBy(F.col("family").alias("key")).agg(F.ceil(F.sum("n") / FAMILY_SHINGLES).alias("slices"))
    dealt = _dealt(members.withColumnRenamed("family", "key"), total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in _whole_groups(batches, 2_000):
            rows = table["row"].to_numpy()
            found = group_texts(table["text"])
            moved = np.flatnonzero(found != np.arange(len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(rows[moved]), pa.array(rows[found[moved]])], names=["a", "b"])

    return dealt.select("key", "s", "t", "row", "text").mapInArrow(run, "a long, b long")


def group_texts(texts: pa.ChunkedArray) -> np.ndarray:
    """``exact_groups`` of the sets of ``texts``."""
    parts = [shingle_sets(piece) for chunk in texts.chunks for _, piece in text_chunks(chunk)]
    sizes = np.concatenate([np.diff(c) for _, c in parts])
    return exact_groups(np.concatenate([s for s, _ in parts]), np.append(0, np.cumsum(sizes)))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component) of every row; a component is named by the smallest id that links lead to."""
    held = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), F.col(text).alias("text")), "minhash_texts")
    signed = stored(signatures(held), "minhash_signatures")
    sets = signed.filter("n > 0").groupBy("a", "b", "n").agg(F.min("row").alias("row"), F.min("id").alias("low"))
    sets = stored(sets, "minhash_sets")
    alike = families(signed.join(sets.select("row"), "row", "left_semi"))
    members = alike.join(sets.select("row", "n"), "row").join(held.select("row", "text"), "row")
    groups = connected_components(exact_links(members)).withColumnRenamed("node", "row")
    named = sets.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
    names = named.groupBy("component").agg(F.min("low").alias("name"))
    named = named.join(names, "component").select("a", "b", "n", "name")
    found = signed.select("id", "n", "a", "b").join(named, ["a", "b", "n"], "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("name", "id").alias("component"))
