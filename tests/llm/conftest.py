"""Fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrame

from kerbline.llm.datasets import read_text_dataset
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_rows(spark, small_data) -> list[tuple]:
    """Return ``(doc_id, text)`` rows for the smallest generated corpus plus the edge cases."""
    rows = (
        read_text_dataset(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    return [(doc_id + 100, text) for doc_id, text in rows] + EDGE_CASE_DOCS


@pytest.fixture(scope="session")
def corpus(frame, corpus_rows) -> DataFrame:
    return with_conflicting_columns(frame(DOCS_SCHEMA, *corpus_rows).repartition(3))


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame(DOCS_SCHEMA)
