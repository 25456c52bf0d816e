"""Score texts by how often their words occur in a training corpus.

Word counts stay in a stored table.  The commonest words go to every task in a
hash table of ``SLOTS`` entries, whatever the corpus; the words that have no slot
are looked up by a join, which therefore never meets a frequent key.  A-Z count
as lower case, and every text ends in one closing token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.llm.words import hash_words, split_words, text_chunks
from embargo_spark.session import stored

SLOT_BITS = 20
HELD_KEYS = 2_000_000


@dataclass
class WordCounts:
    """``table`` has (key, n) for every hashed word; ``total`` and ``distinct`` include the closing token, seen ``texts`` times."""

    table: DataFrame
    texts: int
    total: int
    distinct: int


class KeyCounter:
    """Counts of 64-bit keys, summed while they fit in ``HELD_KEYS`` and handed on when they don't."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count ``keys``; yields a batch (key, n) when too many distinct keys are held."""
        values, n = np.unique(keys, return_counts=True)
        self.keys.append(values)
        self.counts.append(n)
        if sum(map(len, self.keys)) > HELD_KEYS:
            self._merge()
            if len(self.keys[0]) > HELD_KEYS // 2:
                yield from self.flush()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts = [keys[first]], [np.add.reduceat(counts, first)]

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Hand on all that is held."""
        if self.keys and len(np.concatenate(self.keys)):
            self._merge()
            yield pa.RecordBatch.from_arrays([pa.array(self.keys[0].view(np.int64)), pa.array(self.counts[0].astype(np.int64))], names=["key", "n"])
        self.keys, self.counts = [], []


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Count the words of all texts of ``docs``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = KeyCounter()
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                yield from counter.add(hash_words(split_words(texts, lower=True)))
        yield from counter.flush()

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "key long, n long")
    table = stored(found.groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    texts = docs.count()
    sums = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    return WordCounts(table, texts, sums["total"] + texts, sums["distinct"] + (texts > 0))


def score_words(counts: WordCounts, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, score) of every row.

    ``score`` sums log10((c + 1) / (total + distinct + 1)) over the tokens, where
    c is a token's count in training; ``n_known`` counts tokens with c > 0.
    """
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    common = counts.table.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "key")).alias("top")).select("slot", "top.n", "top.key").toArrow()
    keys, known = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int64)
    keys[common["slot"].to_numpy()] = common["key"].to_numpy().view(np.uint64)
    known[common["slot"].to_numpy()] = common["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((keys, np.where(known > 0, np.log10(known + 1.0), -1.0).astype(np.float64)))
    end, floor = np.log10(counts.texts + 1.0), np.log10(counts.total + counts.distinct + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = shared.value
        for batch in batches:
            for at, texts in text_chunks(batch.column(1)):
                n = len(texts)
                words = split_words(texts, lower=True)
                hashes = hash_words(words)
                slots = hashes >> np.uint64(64 - SLOT_BITS)
                hit = (keys[slots] == hashes) & (logs[slots] >= 0)
                of = words.text[hit]
                rare = pa.array(hashes[~hit].view(np.int64))
                cuts = np.searchsorted(words.text[~hit], np.arange(n + 1)).astype(np.int32)
                tokens = np.bincount(words.text, minlength=n) + 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, n), pa.array(tokens.astype(np.int64)),
                    pa.array((np.bincount(of, minlength=n) + (end > 0)).astype(np.int64)),
                    pa.array(np.bincount(of, logs[slots[hit]], minlength=n) + end - tokens * floor),
                    pa.ListArray.from_arrays(pa.array(cuts), rare),
                ], names=["id", "n_tokens", "known", "part", "rare"])

    scored = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    scored = scored.mapInArrow(run, "id long, n_tokens long, known long, part double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "word_scores")
    tail = scored.select("row", F.explode("rare").alias("key")).join(counts.table, "key")
    tail = tail.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"))
    both = scored.drop("rare").join(tail, "row", "left")
    more, add = F.coalesce("more", F.lit(0)), F.coalesce("add", F.lit(0.0))
    return both.select("id", "n_tokens", (F.col("known") + more).alias("n_known"), (F.col("part") + add).alias("score"))
