"""Tests for source mixing: hand-computed targets, sample balance and inclusion probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hearthroll.llm import cube, mixing
from hearthroll.llm.mixing import mix_sources, plan_mix
from tests.compare import sorted_tuples
from tests.llm.corpus import collect_by_id

SCHEMA = "doc_id long, source string, text string"


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        (source, "x " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


@pytest.mark.parametrize("spread", [0, 1.2])
def test_flight_phase_preserves_count_and_size_totals(spread):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(4, spread, 3_000).astype(int)
    probs = rng.random(3_000)
    updated_probs = cube.run_flight_phase(probs, sizes, 2, rng)
    assert (
        ((updated_probs > 0) & (updated_probs < 1)).sum() <= 2
        and updated_probs.min() == 0
        and updated_probs.max() == 1
    )
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_sampling_frequencies_approximate_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(4, 1, 60).astype(int))
    probs = rng.uniform(0.1, 0.9, 60)
    samples = np.array(
        [
            cube.run_landing_phase(
                cube.run_flight_phase(probs, sizes, 40, rng), sizes, rng
            )
            for _ in range(1_500)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert samples.mean(axis=0)[30:] == pytest.approx(probs[30:], abs=0.06)
    assert np.abs(samples @ sizes - probs @ sizes).mean() < 0.2 * sizes.mean()


def test_caps_targets_and_redistributes_excess(spark):
    docs_df = make_sized_documents(
        spark, {"B": [10], "a": [400], "é": [90], None: [500]}
    )
    plan_df = plan_mix(docs_df, (3, 1, 2), budget=1.5)
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        {"B": 20, "a": 325, "é": 180, None: 975}
    )
    named_plan_df = plan_mix(docs_df, {"a": 1, None: 3}, budget=0.4)
    assert dict(named_plan_df.select("source", "target").collect()) == pytest.approx(
        {"B": 0, "a": 100, "é": 0, None: 300}
    )


def test_block_sampling_of_skewed_sources_meets_count_and_size_targets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 128)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    sizes = np.random.default_rng(0).lognormal(3, 1, 2_400).astype(int).tolist()
    docs_df = make_sized_documents(
        spark, {"hot": sizes[:2_000], "rare": sizes[2_000:2_300], "tiny": sizes[2_300:]}
    )
    weights = {"hot": 10, "rare": 5, "tiny": 1}
    plan_df = plan_mix(docs_df, weights, budget=0.6)
    totals = (
        plan_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.sum("copies"), count("*"))
        .collect()
    )
    for source_size, target, sampled_size, copies, doc_count in totals:
        assert sampled_size == pytest.approx(target, abs=5)
        assert copies == pytest.approx(doc_count * target / source_size, abs=1.5)
    assert (
        plan_df.filter("abs(copies - target / source_size) >= 1").count() == 0
        and plan_df.count() == 2_400
    )
    assert sorted_tuples(
        plan_mix(docs_df.repartition(7), weights, budget=0.6)
    ) == sorted_tuples(plan_df)
    assert sorted_tuples(
        plan_mix(docs_df, weights, budget=0.6, seed=1)
    ) != sorted_tuples(plan_df)


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    plan_by_id = collect_by_id(plan_mix(odd, (1,), budget=2.0))
    assert (
        plan_by_id[0].size,
        plan_by_id[20].taken,
        plan_by_id[21].taken,
        plan_by_id[22].size,
    ) == (0, 400_000, 6, 1) and None not in plan_by_id
    mixed_df = mix_sources(odd, (1,), budget=2.0)
    assert sorted(mixed_df.columns) == sorted(odd.columns)
    assert sorted_tuples(mixed_df.select("doc_id", "copy", "size")) == [
        (doc_id, n, "mine") for doc_id in sorted(plan_by_id) for n in (1, 2)
    ]
    assert (
        sorted_tuples(
            plan_mix(odd.filter("doc_id < 3"), (1,)).select("target", "copies")
        )
        == [(0, 0)] * 3
    )
    assert mix_sources(nothing, (1,)).collect() == []
