"""Tables that the corpus tests build: documents with every kind of odd row."""

from __future__ import annotations

import pytest
from odd_documents import SCHEMA, prose


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank, wordless and very long texts, repeated rows, and names that operators use."""
    texts = [prose(k, 40) for k in range(12)]
    texts += [texts[0], texts[0] + " ", texts[1].upper(), texts[2] + " one more", None, "", "  \n", "?! --", "one", prose(99, 30_000)]
    rows = [(k, text, "xx" if k % 3 else None, f"s{k % 2}" if k % 5 else None, "r", k, None) for k, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, prose(7, 40), None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
