"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from logweir.llm import lookups
from logweir.sources.snapshot import table_location


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast lookups to force the salted shuffle joins used for large corpora."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def corpus(shop_snapshot: str) -> dict[int, str]:
    documents = pq.read_table(table_location(shop_snapshot, "documents"))
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
