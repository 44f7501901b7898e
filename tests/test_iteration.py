"""Test that the in-memory and join-based implementations of the iterative algorithms agree."""

from __future__ import annotations

import pytest

from hearthroll.operators.iteration import connected_components, rake, redistribute
from tests.compare import sorted_tuples


def test_connected_components_are_labeled_by_min_node_id(spark, either_way):
    edges_df = spark.sql(
        "VALUES (9, 4), (4, 8), (8, 2), (2, 7), (7, 5), (20, 21), (21, 20), (30, 30) AS t(a, b)"
    )
    chain_component = [(node, 2) for node in (2, 4, 5, 7, 8, 9)]
    assert sorted_tuples(connected_components(edges_df)) == [
        *chain_component,
        (20, 20),
        (21, 20),
        (30, 30),
    ]


def test_redistribute_applies_transition_rates_at_each_step(spark, either_way):
    initial_df = spark.sql("VALUES (1, 80), (2, 0), (3, 20) AS t(node, amount)")
    rates_df = spark.sql(
        "VALUES (1, 1, 0.5D), (1, 2, 0.5D), (2, 2, 1D), (3, 1, 1D) AS t(source, target, share)"
    )
    actual_df = redistribute(initial_df, rates_df, {"once": 1, "twice": 2})
    assert sorted_tuples(actual_df) == [
        (1, 80, 60.0, 30.0),
        (2, 0, 40.0, 70.0),
        (3, 20, 0.0, 0.0),
    ]


def test_raking_scales_to_each_margin_in_turn(spark, either_way):
    cells_df = spark.sql(
        "VALUES (1, 1, 10, 5), (1, 2, 20, 5), (2, 1, 30, 10), (2, 2, 40, 0) AS t(a, b, people, asked)"
    )
    weights_df = rake(cells_df, ["a", "b"], "people", "asked", passes=1).select(
        "a", "b", "weight"
    )
    # Raking on a gives weights 3, 3 and 7. Raking on b then scales the weighted totals from 85 to 40 and 15 to 60.
    assert [weight for *_, weight in sorted_tuples(weights_df)] == pytest.approx(
        [3 * 40 / 85, 3 * 60 / 15, 7 * 40 / 85]
    )
