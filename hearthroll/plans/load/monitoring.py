"""Input metrics for each join in the load: record counts and hot keys.

Both are derived from the same row counts per join key. They use aggregations rather than accumulators,
so task retries do not cause double counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number

from hearthroll.functions.keys import is_key_complete, key_to_string
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS, Level
from hearthroll.operators.groups import union_all
from hearthroll.session import materialize
from hearthroll.sources.census import Census

_CHILDLESS_CONDITION = "accepted_parents > 0 AND accepted_children = 0"


@dataclass(frozen=True)
class JoinKeyCounts:
    """Row counts for both sides of a join, with one row per join key value, including null.

    ``parents`` and ``children`` count all rows; the ``accepted_`` columns count only rows with a complete key.
    """

    parent: Level
    counts: DataFrame

    @classmethod
    def of(cls, census: Census, parent: Level, child: Level) -> JoinKeyCounts:
        join_sides = [
            census.rows(level).select(
                *parent.key,
                lit(level is child).alias("child"),
                is_key_complete(level.key).alias("ok"),
            )
            for level in (parent, child)
        ]
        counts = (
            union_all(join_sides)
            .groupBy(*parent.key)
            .agg(
                F.expr("count_if(NOT child) AS parents"),
                F.expr("count_if(child) AS children"),
                F.expr("count_if(ok AND NOT child) AS accepted_parents"),
                F.expr("count_if(ok AND child) AS accepted_children"),
            )
        )
        return cls(parent, counts)

    def childless_keys(self) -> DataFrame:
        """Return parent keys with no accepted children, materialized so Spark knows their size for join planning."""
        return materialize(
            self.counts.filter(_CHILDLESS_CONDITION).select(*self.parent.key)
        )

    def heaviest(self, top: int) -> DataFrame:
        key_counts = self.counts.select(
            key_to_string(self.parent.key).alias("clave"),
            F.expr("parents + children AS filas"),
        )
        total_rows = key_counts.select(F.sum("filas")).scalar()
        sort_order = (desc("filas"), asc("clave"))
        return (
            key_counts.orderBy(*sort_order)
            .limit(top)
            .select(
                lit(self.parent.record).alias("cruce"),
                row_number().over(Window.orderBy(*sort_order)).alias("puesto"),
                "clave",
                "filas",
                (col("filas") / total_rows).alias("proporcion"),
            )
        )


def count_join_keys(census: Census) -> tuple[JoinKeyCounts, JoinKeyCounts]:
    """Return the row counts per key for the dwelling join and the household join."""
    return JoinKeyCounts.of(census, DWELLINGS, HOUSEHOLDS), JoinKeyCounts.of(
        census, HOUSEHOLDS, PERSONS
    )


def compute_stage_counters(
    by_dwelling: JoinKeyCounts, by_household: JoinKeyCounts
) -> DataFrame:
    def aggregate_counters(key_counts: JoinKeyCounts, **aggregates: str) -> DataFrame:
        totals = key_counts.counts.selectExpr(
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in aggregates.items())
        )
        return totals.unpivot([], list(aggregates), "contador", "valor")

    key_count_expr = "count_if(accepted_parents + accepted_children > 0)"
    error_count_expr = f"count_if({_CHILDLESS_CONDITION})"
    dwelling_counters = aggregate_counters(
        by_dwelling,
        dwellings_read="sum(parents)",
        households_read="sum(children)",
        rows_rejected="sum(parents - accepted_parents + children - accepted_children)",
        dwelling_keys=key_count_expr,
        dwelling_errors=error_count_expr,
    )
    household_counters = aggregate_counters(
        by_household,
        persons_read="sum(children)",
        rows_rejected="sum(children - accepted_children)",
        household_keys=key_count_expr,
        household_errors=error_count_expr,
        persons_written="sum(accepted_children)",
    )
    return (
        dwelling_counters.unionByName(household_counters)
        .groupBy("contador")
        .agg(F.sum("valor").alias("valor"))
    )


def find_hot_keys(
    by_dwelling: JoinKeyCounts, by_household: JoinKeyCounts, top: int = 10
) -> DataFrame:
    return by_dwelling.heaviest(top).unionByName(by_household.heaviest(top))


def load_stage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact counts for each load stage: rows read and rejected, keys, errors and persons written."""
    return compute_stage_counters(*count_join_keys(Census(spark, folder)))


def hot_join_keys(spark: SparkSession, folder: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` keys by row count for each of the load's two joins, with their share of its rows."""
    return find_hot_keys(*count_join_keys(Census(spark, folder)), top)
