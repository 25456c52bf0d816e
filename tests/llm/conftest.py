"""Small tables that the corpus tests build themselves."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, shard string, _row int"

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean plain quarry ridge stone trail".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words that hardly repeats."""
    return " ".join(f"{WORDS[(seed * 7 + i * i + i) % 20]}{(seed * 31 + i * 17) % 997}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, repeated rows and clashing column names."""
    texts = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), prose(2, 60).upper(), prose(3, 30_000), "x " * 500, "\U0001d504 ß\x00 é"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}", None, 1, "a", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, *rows[6][1:])], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
