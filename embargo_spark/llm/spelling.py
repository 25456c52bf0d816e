"""Group spelling variants: words that differ by one letter, and the common form behind a rare one.

One inserted, deleted or replaced letter changes how often letters occur in a
word by one surplus and one deficit at most.  So words are arranged in a trie by
their counts of one letter group after the other.  A search for the variants of
a word goes through it depth first and may spend one surplus and one deficit on
its way; the words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are dealt to tasks as whole branches.  A word looks
into every branch that its budget reaches, and every two branches meet once.  The
number of upper levels grows until no branch holds more than ``BRANCH_WORDS``.

Odd input: null words are left out; case and accents count as they are; words of
any length and alphabet are allowed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.session import stored

WORD = "[A-Za-zÀ-ÿ]+"
#: Letters fall into groups by code point; each group is a level of the trie.
GROUPS = 12
BRANCH_WORDS = 20_000
MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times as common as a word its form must be.
COMMONER = 2
#: Words up to this length are compared many at a time.
SHORT = 40
PAIRS = 200_000


def text_words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word) of every run of letters in every text, with A-Z lower-cased."""
    found = docs.select(F.col(id).alias("id"), F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length("word") == F.length("word")
    return found.select("id", F.when(plain, F.lower("word")).otherwise(F.translate("word", letters, letters.lower())).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words long and frequent enough, ``n`` being their number of rows."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words end to end, and where each word begins."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.append(0, np.cumsum([len(w) for w in words]))


def group_counts(words: list[str]) -> np.ndarray:
    """One row per word: how many of its letters fall into each group."""
    codes, cuts = _codes(words)
    of = np.repeat(np.arange(len(words)), np.diff(cuts))
    return np.bincount(of * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _branch_steps(depth: int) -> list[tuple[int, ...]]:
    """Changes of the first ``depth`` counts within the budget, one of each two that are opposite; the first changes nothing."""
    steps = [s for s in product((0, 1, -1), repeat=depth) if s.count(1) <= 1 and s.count(-1) <= 1]
    return [s for s in steps if next((x for x in s if x), 1) == 1]


def _branches(counted: DataFrame, depth: int) -> DataFrame:
    """Post every word of (word, n, counts) in its own branch, and as a visitor in those its budget reaches."""
    own = F.slice("counts", 1, depth)
    steps = F.array(*[F.array(*[F.lit(x) for x in s]) for s in _branch_steps(depth)]) if depth else F.array(F.array().cast("array<int>"))
    posted = counted.select("word", "n", own.alias("own"), F.explode(steps).alias("step"))
    posted = posted.withColumn("branch", F.zip_with("own", "step", lambda a, b: a + b)).filter(~F.exists("branch", lambda c: c < 0))
    return posted.select(
        F.array_join("branch", ",").alias("branch"), "word", "n",
        F.array_contains("step", 1).alias("up"), F.array_contains("step", -1).alias("down"),
    )


def _depth(counted: DataFrame) -> int:
    """The fewest levels at which no branch has more than ``BRANCH_WORDS`` words."""
    alike = counted.groupBy("counts").count()
    levels = alike.select("count", F.explode(F.sequence(F.lit(0), F.lit(GROUPS))).alias("depth"), "counts")
    sizes = levels.groupBy("depth", F.slice("counts", F.lit(1), F.col("depth"))).agg(F.sum("count").alias("n")).groupBy("depth").agg(F.max("n").alias("n"))
    fitting = [r["depth"] for r in sizes.collect() if r["n"] <= BRANCH_WORDS]
    return min(fitting, default=GROUPS)


def search(counts: np.ndarray, asked: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``counts``, row of ``asked``) that one surplus and one deficit can explain.

    ``counts`` is sorted row by row and stands for the trie; ``up`` and ``down``
    tell which searches still have their surplus and deficit.
    """
    every = np.arange(len(asked))
    todo = [(0, len(counts), 0, every, up, down)]
    while todo:
        low, high, level, rows, plus, minus = todo.pop()
        if high - low == 1 and level < counts.shape[1]:
            # A branch of one word needs no further levels.
            rest = counts[low, level:] - asked[rows, level:]
            fits = (np.maximum(rest, 0).sum(1) <= plus) & (np.maximum(-rest, 0).sum(1) <= minus)
            yield np.full(fits.sum(), low), rows[fits]
            continue
        if level == counts.shape[1]:
            yield np.repeat(np.arange(low, high), len(rows)), np.tile(rows, high - low)
            continue
        column = counts[low:high, level]
        starts = np.append(np.flatnonzero(np.append(True, column[1:] != column[:-1])), high - low)
        mine = asked[rows, level]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            more = column[a] - mine
            fits = (more == 0) | ((more == 1) & plus) | ((more == -1) & minus)
            if fits.any():
                more = more[fits]
                todo.append((low + a, low + b, level + 1, rows[fits], plus[fits] & (more != 1), minus[fits] & (more != -1)))


def one_apart(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _apart(words: list[str], codes: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``one_apart`` of many pairs of rows of ``words``; ``codes`` holds the letters of the short ones, ``size`` all lengths."""
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    found = np.zeros(len(a), bool)
    short = size[b] <= SHORT
    for i in np.flatnonzero(~short):
        found[i] = one_apart(words[a[i]], words[b[i]])
    pairs = np.flatnonzero(short & (size[b] - size[a] <= 1))
    x, y = codes[a[pairs]], codes[b[pairs]]
    differ = x != y
    # Behind the first difference, the longer word must go on as the shorter one does.
    behind = np.arange(codes.shape[1] - 1) >= differ.argmax(1)[:, None]
    shifted = (x[:, :-1] != y[:, 1:]) & behind
    found[pairs] = np.where(size[a[pairs]] == size[b[pairs]], differ.sum(1) == 1, ~shifted.any(1))
    return found


def _batched(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer pieces of about ``PAIRS`` each."""
    held, n = [], 0
    for x, y in pairs:
        for at in range(0, len(x), PAIRS):
            held.append((x[at : at + PAIRS], y[at : at + PAIRS]))
            n += len(held[-1][0])
            if n >= PAIRS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _variants(words: list[str], up: np.ndarray, down: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` that are one letter apart, in one branch that begins at ``depth``; those that spent budget are visitors."""
    counts = group_counts(words)[:, depth:].astype(np.int32)
    size = np.array([len(w) for w in words])
    codes = np.array([w[: SHORT + 2] for w in words], f"<U{SHORT + 2}").view(np.uint32).reshape(len(words), -1)
    codes = codes.astype(np.uint8 if codes.max(initial=0) < 256 else np.uint32)
    home = np.flatnonzero(~up & ~down)
    if depth < GROUPS:
        home = home[np.lexsort(counts[home].T[::-1])]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for x, y in _batched(search(counts[home], counts, ~up, ~down)) if len(home) else ():
        x = home[x]
        new = up[y] | down[y] | (x < y)
        x, y = x[new], y[new]
        near = _apart(words, codes, size, x, y)
        a.append(x[near])
        b.append(y[near])
    return np.concatenate(a), np.concatenate(b)


def _counted(words: DataFrame) -> DataFrame:
    """(word, n) with the word's letter-group ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(batch.column(0).to_pylist()).astype(np.int32)
            cuts = np.arange(0, counts.size + 1, GROUPS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(counts.ravel()))], names=["word", "n", "counts"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, counts array<int>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words of (word, n) that are one letter apart, in both orders."""
    counted = stored(_counted(words), "word_letter_counts")
    depth = _depth(counted)

    def run(branch: pa.Table) -> pa.Table:
        a, b = _variants(branch["word"].to_pylist(), branch["up"].to_numpy(), branch["down"].to_numpy(), depth)
        one, other = branch.take(pa.array(np.append(a, b))), branch.take(pa.array(np.append(b, a)))
        return pa.table({"word": one["word"], "n": one["n"], "other": other["word"], "other_n": other["n"]})

    return _branches(counted, depth).groupBy("branch").applyInArrow(run, "word string, n long, other string, other_n long")


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) of (word, form): forms are followed to the last, twice as far in every round."""
    now = stored(links.select("word", F.col("form").alias("root")), "word_roots")
    moved = True
    while moved:
        ahead = now.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        now = now.join(ahead, F.col("root") == F.col("_at"), "left")
        now = stored(now.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word_roots")
        moved = not now.filter("_moved").isEmpty()
        now = now.drop("_moved")
    return now


def variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of a vocabulary (word, n) of distinct words.

    ``n_near`` counts the words one letter apart.  The commonest of them, the
    first in code-point order among equals, is the word's ``form`` if it is
    ``COMMONER`` times as common; ``root`` is the last form that forms lead to.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.rank") >= COMMONER * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "word_forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
