from __future__ import annotations

import pytest

from hearthroll.llm import shared_keys
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])


@pytest.fixture
def small_chunks(monkeypatch):
    """Limit each chunk to a few documents, so that keys are shared both within and across chunks."""
    monkeypatch.setattr(shared_keys, "CHUNK_BYTES", 8_000)
