"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters counts as a blank.  Each task
sums n-gram counts per language into hashed buckets; Spark adds them up, and the
table of log-probabilities (languages times ``BUCKETS``, whatever the corpus) is
broadcast.  Scoring looks up every n-gram of a batch of texts at once and adds
the rows by text.

Odd input: null texts and texts without a letter are ``und`` with score 0, as is
every text when nothing was learned; rows without a language teach nothing;
ties go to the first language in order; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.llm.words import text_chunks

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass
class Model:
    """Log-probabilities of each bucket and of each language, one column per language."""

    languages: list[str]
    buckets: np.ndarray
    prior: np.ndarray


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points with blanks for all but letters, each text's start, and its number of letters.

    Texts are parted by as many blanks as keep an n-gram within one text.
    """
    lowered = [t.lower() + " " * max(ORDERS) for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    letter = _LETTER[np.minimum(codes, 0xFFFF)]
    far = np.flatnonzero(codes > 0xFFFF)
    letter[far] = [chr(c).isalpha() for c in codes[far]]
    return np.where(letter, codes, 32).astype(np.uint32), starts, np.add.reduceat(letter, starts, dtype=np.int64)


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashed bucket of the n-gram at each position; the last text's blanks close the array."""
    h = np.full(len(codes) - max(ORDERS) + 1, order, np.uint32)
    for k in range(order):
        h = (h ^ codes[k : k + len(h)]) * _FACTORS[k]
        h ^= h >> np.uint32(15)
    return h % np.uint32(BUCKETS)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from every row that has a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at, texts in text_chunks(batch.column(0)):
                names = np.array(batch.column(1).slice(at, len(texts)).to_pylist(), object)
                bodies = np.array(texts.to_pylist(), object)
                for name in set(names):
                    own = bodies[names == name]
                    codes, _, _ = _letters(list(own))
                    total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    total[BUCKETS] += len(own)
                    for order in ORDERS:
                        total[:BUCKETS] += np.bincount(_buckets(codes, order), minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(used)), "bucket": pa.array(used.astype(np.int32)), "n": pa.array(total[used])})

    known = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = known.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["language"].unique().to_pylist())
    table = np.zeros((BUCKETS + 1, len(languages)))
    column = {name: i for i, name in enumerate(languages)}
    table[counts["bucket"].to_numpy(), [column[x] for x in counts["language"].to_pylist()]] = counts["n"].to_numpy()
    seen = table[:BUCKETS] + SMOOTHING
    return Model(languages, np.log(seen / seen.sum(0)).astype(np.float32), np.log(table[BUCKETS] / max(1, table[BUCKETS].sum())))


def score_texts(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's likeliest language (-1: no letter) and its posterior probability."""
    codes, starts, letters = _letters(texts)
    total = np.tile(model.prior, (len(texts), 1))
    for order in ORDERS:
        grams = _buckets(codes, order)
        # Few positions at a time, so that memory does not grow with the number of languages.
        step = max(1, 4_000_000 // max(1, len(model.languages)))
        for at in range(0, len(grams), step):
            part = model.buckets[grams[at : at + step]]
            first = int(np.searchsorted(starts, at, "right")) - 1
            last = int(np.searchsorted(starts, at + len(part), "left"))
            total[first:last] += np.add.reduceat(part, np.maximum(starts[first:last] - at, 0), axis=0, dtype=np.float64)
    best = total.argmax(1)
    share = 1 / np.exp(total - total[np.arange(len(total)), best][:, None]).sum(1)
    return np.where(letters > 0, best, -1), np.where(letters > 0, share, 0.0)


def predict(model: Model, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, language, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for at, texts in text_chunks(batch.column(1)):
                if len(names) > 1:
                    best, share = score_texts(shared.value, texts.to_pylist())
                else:
                    best, share = np.full(len(texts), -1), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(names[best], pa.string()), pa.array(share)], names=["id", "language", "score"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, language string, score double")
