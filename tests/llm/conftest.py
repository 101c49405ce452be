"""Small corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def sample_texts(sample_tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_tables, "documents")
    }


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS)), "doc_id bigint, text string"
    )
