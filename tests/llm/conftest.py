"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from reviewloom.llm import frames


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Force shuffle joins to simulate intermediate results that are too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture(scope="session")
def sample_documents(sample_data):
    """Return the rows of the sample `documents` table as dicts, sorted by `doc_id`."""
    return (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
