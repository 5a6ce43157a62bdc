"""Documents with odd rows: nulls, empty and repeated texts, a very long one, and columns with the operators' names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, quality string, secrets int, leaks int, node int, words string"
ODD = [None, "", "  \n\t", "one", "one", "é" * 5000, "word " * 30_000, "a b c d e f g h i j k l", "!!! ### \u0000  "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "x", 1, 2, 3, None) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")


@pytest.fixture(scope="session")
def documents(spark, root):
    return spark.read.parquet(f"{root}/sf0.01/documents.parquet")
