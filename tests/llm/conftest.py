"""Helpers of the text operators' tests; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, source string, size string, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """A table from (doc_id, text) rows, with extra columns named like operators' own."""
    return lambda rows: spark.createDataFrame([(k, text, f"s{(k or 0) % 3}" if k != 1 else None, "x", "y") for k, text in rows], DOCUMENT)


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, repeated rows, ties, a null id and one very long text."""
    long = " ".join(random.Random(5).choice("abcdefgh") * 3 for _ in range(60_000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (4, "one two"), (5, "One TWO"), (6, long), (None, "no id here at all now"), (7, "é ü 日本")]
