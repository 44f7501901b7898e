"""Helpers to union DataFrames, route their rows and diff them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_matching_route(routes: Mapping[str, Column], otherwise: str) -> Column:
    """Return the name of the first route whose condition is true, so each row gets exactly one route."""
    (name, condition), *rest = routes.items()
    route = when(condition, name)
    for name, condition in rest:
        route = route.when(condition, name)
    return route.otherwise(otherwise)


def multiset_difference(
    old_df: DataFrame, new_df: DataFrame, old_count_col: str, new_count_col: str
) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames, with both counts."""
    combined = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    counts = combined.groupBy(*old_df.columns).agg(
        count_if(~col("_new")).alias(old_count_col),
        count_if("_new").alias(new_count_col),
    )
    return counts.filter(col(old_count_col) != col(new_count_col))
