"""Rows that every operator must survive, made up for these tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string, _id long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like results."""
    plain = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew potions nearby"
    rows = [(1, plain, "en", "a", 91, "x", "y", 7), (1, plain, "en", "a", 91, "x", "y", 7), (2, None, None, None, None, None, None, None),
            (3, "", "en", "a", 0, None, None, 1), (None, "no id here", "en", None, 10, "1", "2", 3), (4, " \n\t 12 -- !! ", "de", "b", 14, "", "", 0),
            (5, "lang " * 60_000, "de", "b", 300_000, None, "z", 2), (6, "x" * 200_000, "fr", "b", 200_000, None, None, 2),
            (7, "Fuß ça va 你好 \U0001f600 é", "fr", "c", 20, None, None, 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
