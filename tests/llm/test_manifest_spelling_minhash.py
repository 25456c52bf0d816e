"""Manifest proofs, spelling variants and near copies against plain versions, on rows the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from embargo_spark.llm import manifest, minhash, spelling
from tests.llm.conftest import prose

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def _tree(nodes):
    """Root and, for each node, the siblings joined from the lowest level up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for a in runs:
            for k, members in enumerate(below[a : a + 16]):
                for i in members:
                    proofs[i] += "".join(nodes[a : a + k] + nodes[a + k + 1 : a + 16])
        nodes, below = [_hash(*nodes[a : a + 16]) for a in runs], [sum(below[a : a + 16], []) for a in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def many_docs(spark, odd_docs):
    """One source with three levels of runs, one with a single row, and the odd rows."""
    more = [(i, f"text {i}", "en", "big" if i else "alone", i, 0, "a", 0) for i in range(300)]
    return odd_docs.union(spark.createDataFrame(more, odd_docs.schema))


def test_proofs_equal_a_plain_tree(many_docs):
    made = manifest.build(many_docs, FIELDS, carry={"doc_id": F.col("doc_id")})
    groups = defaultdict(list)
    for r in many_docs.collect():
        groups[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = _tree([head for head, _ in trees])
    assert made.root == root
    want = Counter()
    for g, (head, proofs), top in zip(order, trees, above, strict=True):
        want.update((leaf, head, _hash(proof + top)) for (*_, leaf), proof in zip(sorted(groups[g]), proofs, strict=True))
    siblings = F.col("siblings")
    found = manifest.prove(made, made.leaves).select("digest", "subroot", manifest.proof_digest(siblings), manifest.fold(F.col("digest"), siblings))
    rows = found.collect()
    assert Counter(tuple(r)[:3] for r in rows) == want
    assert all(r[3] == root for r in rows)
    some = made.leaves.filter("doc_id % 50 = 7")
    part = manifest.prove(made, some).select("digest", "subroot", manifest.proof_digest(siblings)).collect()
    assert len(part) == some.count() and not Counter(map(tuple, part)) - want


def test_proofs_are_joined_without_a_broadcast_of_their_ways(many_docs, capsys):
    made = manifest.build(many_docs, FIELDS)
    manifest.prove(made, made.leaves).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin [tree" in joins[0]
    assert not any("BroadcastHashJoin [digest" in line for line in joins)


def test_manifest_of_nothing(no_docs):
    made = manifest.build(no_docs, FIELDS)
    assert made.root is None and manifest.prove(made, made.leaves).isEmpty()


def _components(sets):
    """Plain version: the lowest index each set is linked with."""
    low = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def _near_copies(n):
    """Made-up texts in a few families whose members differ in some words."""
    rng, texts = random.Random(5), []
    for i in range(n):
        words = prose(i % 7, 120).split()
        for _ in range(rng.choice([0, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = f"other{rng.randrange(99)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("slices", [None, 3])
def test_near_copies_equal_all_pairs(spark, odd_docs, monkeypatch, slices):
    if slices:
        # Lists and families so small that they are dealt out as slices.
        monkeypatch.setattr(minhash, "LIST_ROWS", slices)
        monkeypatch.setattr(minhash, "FAMILY_SHINGLES", 500)
    docs = odd_docs.filter("doc_id is not null").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(_near_copies(80))], docs.schema))
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    sets = []
    for r in rows:
        words = "".join(c.lower() if c.isascii() else c for c in r["text"] or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    want = Counter((r["doc_id"], len(s), rows[low]["doc_id"]) for r, s, low in zip(rows, sets, _components(sets), strict=True))
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == want


def test_near_copies_of_odd_and_empty_tables(odd_docs, no_docs):
    assert minhash.near_duplicates(no_docs).isEmpty()
    assert minhash.near_duplicates(odd_docs).count() == odd_docs.count()


def test_similar_sets_agree_in_enough_coordinates():
    texts = _near_copies(60)
    shingles, cuts = minhash.shingle_sets(pa.array(texts, pa.large_string()))
    sets = [set(shingles[a:b].tolist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    bits = np.stack([c.to_numpy() for c in minhash._signed(pa.array(texts, pa.large_string()))[-2:]], 1).view(np.uint64)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                assert np.bitwise_count(bits[i] ^ bits[j]).sum() <= minhash.COORDINATES - minhash.MIN_MATCHES


def _distance_one(a, b):
    cut = {a[:i] + a[i + 1 :] for i in range(len(a))}, {b[:i] + b[i + 1 :] for i in range(len(b))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return replaced or b in cut[0] or a in cut[1]


@pytest.mark.parametrize("branch", [None, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, branch):
    if branch:
        monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(4, 7))) for _ in range(400)} | {"x" * 60, "x" * 61, "x" * 59 + "y", "ñandú"}
    counts = {w: rng.choice([3, 3, 4, 7, 15, 40, 90]) for w in words}
    near = {w: [v for v in words if v != w and _distance_one(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    want = Counter()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        want[w, form[w], root, counts[w], len(near[w]), counts.get(form[w])] += 1
    found = spelling.variants(spark.createDataFrame(sorted(counts.items()), "word string, n long"))
    assert Counter(map(tuple, found.collect())) == want


def test_words_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    assert spelling.variants(spelling.vocabulary(spelling.text_words(no_docs))).isEmpty()
    docs = spark.createDataFrame([(1, "Été ÉTÉ it's x1y"), (None, None)], "doc_id long, text string")
    assert [r["word"] for r in spelling.text_words(docs).collect()] == ["Été", "ÉtÉ", "it", "s", "x", "y"]
    assert spelling.vocabulary(spelling.text_words(odd_docs)).filter("word is null").isEmpty()
