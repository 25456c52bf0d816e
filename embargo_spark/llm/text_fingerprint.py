"""Fingerprints of texts as multisets of paragraphs, which add and subtract.

Each paragraph (a ``\\n``-separated part) is hashed into a wide vector; a text's
fingerprint is the sum of its paragraphs' vectors, each element modulo 2**60.
Equal multisets of paragraphs have equal fingerprints in any order, and a
paragraph is inserted or deleted by adding or subtracting its vector.

The vector has two parts.  ``STRONG`` elements are salted hashes of the whole
paragraph and tell texts apart.  The others count, for 60 hash bits, the clauses
of the paragraph that have the bit set; as signs, these counts are random
projections, so the cosine between two fingerprints estimates how much of their
clauses two texts share.  A clause ends at a punctuation mark or after a word that
ends in D, S, Y, 3, 7 or a letter of another script than Latin, so texts without
punctuation have clauses too, and an insertion moves none but its own.  All work is done by built-in SQL functions.

Odd input: a null text counts as empty, and an empty text is one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRONG = 4
#: Hash bits counted in one element, and the bits of each counter: room for a thousand million clauses.
FIELDS, FIELD_BITS = 2, 30
#: Where one clause ends and the next begins.
CLAUSE_END = r"[.,;:!?]+\s*|(?<=[dsyDSY37\x{250}-\x{10FFFF}])\s+"
MODULUS_MASK = (1 << 60) - 1
#: One counter's lowest bit in each of the fields that share an element.
_UNITS = sum(1 << (FIELD_BITS * i) for i in range(FIELDS))
_FIELD_MASK = (1 << FIELD_BITS) - 1


def _total(values: Column) -> Column:
    """Sum of an array of longs below 2**60, modulo 2**60."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: (a + x).bitwiseAND(F.lit(MODULUS_MASK)))


def _strong(paragraphs: Column, salt: int) -> Column:
    """Sum of one salted hash of each paragraph."""
    return _total(F.transform(paragraphs, lambda p: F.xxhash64(F.lit(salt), p).bitwiseAND(F.lit(MODULUS_MASK))))


def _counts(hashes: Column, bit: int) -> Column:
    """Clauses that have hash bit ``bit`` set, and those of the bit ``FIELD_BITS`` above it."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: (a + F.shiftright(h, bit).bitwiseAND(F.lit(_UNITS))).bitwiseAND(F.lit(MODULUS_MASK)))


def with_fingerprint(docs: DataFrame, name: str, text: Column) -> DataFrame:
    """``docs`` with one more column ``name``: the fingerprint of ``text``, an array of longs."""
    paragraphs, clauses = f"_{name}_paragraphs", f"_{name}_clauses"
    split = docs.withColumn(paragraphs, F.split(F.coalesce(text, F.lit("")), "\n", -1))
    pieces = F.flatten(F.transform(paragraphs, lambda p: F.split(p, CLAUSE_END)))
    hashes = F.transform(F.filter(pieces, lambda c: c != ""), lambda c: F.xxhash64(c))
    split = split.withColumn(clauses, hashes)
    elements = [_strong(F.col(paragraphs), salt) for salt in range(STRONG)] + [F.size(clauses).cast("long")]
    elements += [_counts(F.col(clauses), bit) for bit in range(FIELD_BITS)]
    return split.withColumn(name, F.array(*elements)).drop(paragraphs, clauses)


def combine(one: Column, other: Column) -> Column:
    """Fingerprint of two texts joined by a line break."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint of the text without the paragraphs of ``part``."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def written(value: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def _signs(value: Column) -> Column:
    """The clause counts as sums of signs: plus one for a set bit, minus one otherwise."""
    number = F.element_at(value, STRONG + 1)
    fields = F.slice(value, STRONG + 2, FIELD_BITS)
    counts = F.flatten(F.transform(fields, lambda x: F.array(*[F.shiftright(x, FIELD_BITS * i).bitwiseAND(F.lit(_FIELD_MASK)) for i in range(FIELDS)])))
    return F.transform(counts, lambda c: (2 * c - number).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of clauses in common, from 0 to 1; equal fingerprints give 1."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    a, b = _signs(one), _signs(other)
    cosine = F.coalesce(F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b))), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
