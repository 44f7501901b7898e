"""Shared fixtures: a local Spark session, the sample datasets and small generated inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hearthroll.operators import bounds, clustering, iteration, lookup, skew
from hearthroll.session import local_session
from tests.inputs import make_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_skewed(monkeypatch):
    """Lower the skew thresholds so that a key with a few dozen rows is treated as a hot key and split."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 20)


@pytest.fixture
def never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(bounds, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_large(as_if_skewed, never_broadcast):
    """Force the large-input code paths: split hot keys and disable broadcast joins."""


@pytest.fixture
def many_files(spark, monkeypatch):
    """Force even small tables to be written as multiple files."""
    monkeypatch.setattr(clustering, "MIN_RANGE_ROWS", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["in memory", "by joins"])
def either_way(request, monkeypatch):
    """Run a test twice: once with small tables collected to the driver, and once with distributed joins."""
    if request.param == "by joins":
        monkeypatch.setattr(lookup, "INLINE_ENTRIES", 0)
        monkeypatch.setattr(iteration, "LOCAL_ROWS", 0)
