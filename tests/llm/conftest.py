"""Fixtures for the sample corpus, sorted by document ID, and the session's pseudonymization key."""

import pytest

from furlong.llm.inputs import PSEUDONYM_KEY_CONFIG
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> list[str | None]:
    return [row["text"] for row in sample_documents]


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_rows(sample_dir, "labels")
        if row["quality"] is not None
    }


@pytest.fixture
def keyed(spark):
    """Set a dummy pseudonymization key on the session for one test."""
    spark.conf.set(PSEUDONYM_KEY_CONFIG, "not a real key")
    yield
    spark.conf.unset(PSEUDONYM_KEY_CONFIG)
