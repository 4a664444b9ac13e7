"""Small documents that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, length string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names the operators use too."""
    def make(rows, sources=None):
        sources = sources or ["s"] * len(rows)
        return spark.createDataFrame([(i, t, "en", s, "x", "y", "z") for (i, t), s in zip(rows, sources)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: missing, empty, blank, repeated, foreign, spaced, and one very long."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one word"), (4, "one word"), (5, "Größe naïve 東京 😀 don't  two\n\nlines "),
            (6, "a\x1fb c d e <|endoftext|> f"), (7, " ".join(f"word{i % 997} and" for i in range(20_000))), (8, "x" * 5000)]


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
