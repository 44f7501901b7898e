"""Test that the join operators match plain joins and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthroll.operators.joins import (
    find_childless_parents,
    prefilter_by_keys,
    join_parent_struct,
    salted_join,
)
from hearthroll.operators.skew import find_hot_keys
from tests.compare import sorted_tuples


@pytest.fixture
def children(spark):
    """Return a skewed DataFrame: a third of the rows are exact duplicates with key 7, and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 100 END AS k"
    )
    return spark.range(600, numPartitions=20).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS child"
    )


@pytest.fixture
def parents(spark):
    return spark.sql(
        "VALUES (7, 'hot'), (7, 'again'), (2, 'cold'), (NULL, 'none'), (500, 'alone') AS t(k, parent)"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(children, parents, as_if_large, how):
    assert sorted_tuples(salted_join(children, parents, ["k"], how)) == sorted_tuples(
        children.join(parents, "k", how)
    )


def test_null_safe_join_matches_null_keys(children, parents, as_if_large):
    joined_df = salted_join(children, parents, ["k"], "inner", null_safe=True)
    assert joined_df.filter("k IS NULL AND parent = 'none'").count() == 100


def test_salted_join_rejects_full_outer_join(children, parents):
    with pytest.raises(ValueError, match="full"):
        salted_join(children, parents, ["k"], "full")


def test_salting_splits_hot_keys_with_duplicate_rows(children, as_if_skewed):
    hot_keys = find_hot_keys(children, ["k"])
    assert sorted_tuples(children.filter(hot_keys.is_hot()).select("k").distinct()) == [
        (None,),
        (7,),
    ]
    bucket_counts_df = (
        children.withColumn("salt", hot_keys.salt(children))
        .groupBy("k", "salt")
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] <= 100


def test_hot_key_detection_skips_small_input(children):
    assert not find_hot_keys(children, ["k"])


def test_missing_parent_yields_null_struct(spark):
    df = spark.sql("VALUES (1), (2), (NULL) AS t(k)")
    nested_df = join_parent_struct(
        df,
        spark.sql("VALUES (1, int(NULL)), (NULL, 5) AS t(k, size)"),
        ["k"],
        "parent",
        ["size"],
    )
    assert sorted_tuples(nested_df) == [(None, None), (1, (None,)), (2, None)]


def test_parent_with_null_key_is_childless(children, parents):
    assert sorted_tuples(find_childless_parents(parents, children, ["k"])) == [
        (None, "none"),
        (500, "alone"),
    ]


def test_prefilter_keeps_only_matching_keys(children, parents):
    assert sorted_tuples(
        prefilter_by_keys(children, parents, ["k"]).select("k").distinct()
    ) == [(2,), (7,)]


def test_prefilter_is_skipped_when_keys_are_too_large_to_broadcast(
    children, parents, never_broadcast
):
    assert prefilter_by_keys(children, parents, ["k"]) is children
