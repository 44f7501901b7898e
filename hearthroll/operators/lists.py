"""Collect rows into sorted arrays per key, and explode them back into rows.

An array is a single value in a single row, so all rows of a key must fit in one task. If a key can exceed
that, add a block number to the key, as the household rosters do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from hearthroll.operators.groups import union_all


def group_rows(
    df: DataFrame,
    key: Sequence[str],
    array_col: str,
    element: Column,
    order: Column | None = None,
) -> DataFrame:
    """Collect ``element`` into ``array_col`` per key, sorted ascending by ``order`` (default: the element itself)."""
    if order is None:
        elements = sort_array(collect_list(element))
    else:
        elements = sort_array(
            collect_list(struct(order.alias("order"), element.alias("member")))
        )["member"]
    return df.groupBy(*key).agg(elements.alias(array_col))


def explode_groups(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its fields and its 1-based index in ``position_col``."""
    other_cols = [column for column in df.columns if column != array_col]
    exploded = df.select(*other_cols, posexplode(array_col).alias("_index", "_member"))
    return exploded.select(
        *other_cols, (col("_index") + 1).alias(position_col), "_member.*"
    )


def cogroup(dfs: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Return one row per key found in any input, with a sorted, possibly empty array of each input's rows.

    Null keys are grouped like any other. All inputs share one shuffle and no join is needed.
    """
    tagged = [
        df.select(*key, struct(*df.drop(*key).columns).alias(name))
        for name, df in dfs.items()
    ]
    arrays = (sort_array(collect_list(name)).alias(name) for name in dfs)
    # Repartition first: most keys have a row or two per input, and rows are cheaper to shuffle than short arrays.
    return union_all(tagged).repartition(*key).groupBy(*key).agg(*arrays)
