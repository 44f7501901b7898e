"""Skew-tolerant window calculations: running sums, group totals and nearest non-null values.

A window processes a whole group in one task. Here, hot groups are range-partitioned, the window runs
within each range, and a one-row summary per range propagates the results across range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from hearthroll.functions.constants import constant
from hearthroll.operators.skew import HotKeys, find_hot_keys

_SAMPLES_PER_RANGE = 20


def with_window_stats(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    *,
    weight: Column | None = None,
    carry: Column | None = None,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Add four window columns, partitioned by ``key`` and ordered by ``order_cols``.

    ``preceding`` is the sum of ``weight`` over earlier rows and ``total`` is its sum over the group;
    ``weight`` defaults to 1. ``previous`` and ``following`` are the nearest non-null ``carry`` values
    before and after the row. Columns that the caller does not select are not computed.

    ``order_cols`` must be integer columns that uniquely identify a row in its group; nulls sort first.
    ``carry`` must have a fixed-width type. ``sample_of`` is a cheaper DataFrame to sample for hot keys,
    such as the source table of ``df``, and must have the same key and order columns.
    """
    sample_of = df if sample_of is None else sample_of
    hot_keys = find_hot_keys(sample_of, key)
    prepared = df.withColumns(
        {
            "_weight": lit(1) if weight is None else weight,
            "_carry": lit(None).cast("int") if carry is None else carry,
        }
    )
    if not hot_keys:
        return _apply_window(prepared, key, order_cols).drop("_weight", "_carry")

    with_range = prepared.withColumn(
        "_range",
        when(hot_keys.is_hot(), _assign_range_id(sample_of, hot_keys, order_cols)),
    )
    # Safe to broadcast: one row per hot key and range, and there are only a few of each per shuffle
    # partition regardless of the input size.
    range_stats = _cross_range_stats(
        with_range.filter(hot_keys.is_hot()), key, order_cols
    )
    same_range = [
        col(name).eqNullSafe(col(f"_across.{name}")) for name in (*key, "_range")
    ]
    joined = _apply_window(with_range, [*key, "_range"], order_cols).join(
        broadcast(range_stats), reduce(and_, same_range), "left"
    )
    return joined.select(
        *df.columns,
        (col("preceding") + coalesce("_across.preceding", lit(0))).alias("preceding"),
        coalesce("_across.total", "total").alias("total"),
        coalesce("previous", "_across.previous").alias("previous"),
        coalesce("following", "_across.following").alias("following"),
    )


def _apply_window(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    first: str = "_carry",
    last: str = "_carry",
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "preceding": F.sum("_weight").over(running_window) - col("_weight"),
            "total": F.sum("_weight").over(full_window),
            "previous": expr(f"lag({last}) IGNORE NULLS").over(window),
            "following": expr(f"lead({first}) IGNORE NULLS").over(window),
        }
    )


def _cross_range_stats(
    hot_df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each range of a hot group to one row and compute the window statistics across ranges."""
    sort_key = when(isnotnull("_carry"), struct(*order_cols))
    ranges = hot_df.groupBy(*key, "_range").agg(
        F.sum("_weight").alias("_weight"),
        min_by("_carry", sort_key).alias("_first"),
        max_by("_carry", sort_key).alias("_last"),
    )
    range_stats = _apply_window(ranges, key, ["_range"], first="_first", last="_last")
    return range_stats.select(
        struct(*key, "_range", "preceding", "total", "previous", "following").alias(
            "_across"
        )
    )


def _assign_range_id(
    sample_of: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> Column:
    """Return the range id of each hot-key row, found by binary search over sampled range boundaries.

    The boundaries are literals in the plan, so the ranges are consistent across stages and retries.
    """
    sort_key = array(
        hot_keys.fingerprint(), *(col(name).cast("bigint") for name in order_cols)
    )
    expected_samples = _SAMPLES_PER_RANGE * sum(hot_keys.slices.values())
    samples = (
        sample_of.filter(hot_keys.is_hot())
        .select(sort_key.alias("place"))
        .sample(min(1.0, _SAMPLES_PER_RANGE / hot_keys.slice_rows), seed=0)
        .orderBy("place")
        .limit(4 * expected_samples)
        .collect()
    )
    boundaries = [
        row["place"] for row in samples[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]
    boundary_array = constant(boundaries, "array<array<bigint>>")
    strides = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundary_array, index + stride) <= sort_key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_search)
