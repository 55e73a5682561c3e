"""Tables for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [  # made up for the tests
    None, "", " ", "\n\n", "One", "one", "a b c", "A b C", "Straße ÄÖ ist lang", "Straße äö ist lang",
    "x" * 500, "tail\n", "\ttabs\tand\x0bmore \r\n", "word " * 3000, "é" * 60 + "\n" + "é" * 60,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with NULL and blank texts, copies, and columns whose names operators also use."""
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", i, "clash", i) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[:9])]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size int, text_hash string, before int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def small_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def tuples(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())
