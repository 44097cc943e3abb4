"""Made-up documents with the odd cases that every operator must take."""

import pytest
from odd_documents import SCHEMA, words


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    base, passage = words(1, 120), words(99, 20)
    texts = [base, base, base + " end", base.replace("a", "A"), None, "", " \t\n ", "one", "one two  three", words(2, 9000),
             words(3, 60) + "\n" + passage + " " + words(4, 40), passage + " " + words(5, 50), "x" * 5000, "idiot " + words(6, 30),
             "one  two   three", *(words(i, 80) for i in range(20, 50))]
    out = [(i, t, "en" if i % 4 else None, [None, "b", "a", "c"][i % 4], len(t or ""), "own") for i, t in enumerate(texts)]
    return [*out, out[7], out[20]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
