"""Dry-run comparisons that show what a new delivery or dictionary edition would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from hearthroll.layout import HOUSEHOLDS, LEVELS
from hearthroll.operators.counts import get_coded_columns_by_level, code_counts
from hearthroll.operators.groups import (
    first_matching_route,
    multiset_difference,
    union_all,
)
from hearthroll.operators.joins import salted_join
from hearthroll.plans.ingest.household_files import get_accepted_lines
from hearthroll.session import materialize
from hearthroll.sources.census import CODE_LINES, CODES, HOUSEHOLD_LINES, Census
from hearthroll.sources.delimited import parse_lines
from hearthroll.sources.editions import build_code_edition


def household_delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return household rows whose counts differ between a delivery and the stored table, with both counts.

    Only household keys present in the delivery are compared. An empty result means the delivery has no changes.
    """
    census = Census(spark, folder)
    parsed = parse_lines(census.table(HOUSEHOLD_LINES), HOUSEHOLDS)
    incoming = materialize(get_accepted_lines(parsed).select(*HOUSEHOLDS.columns))
    stored = salted_join(
        census.identified(HOUSEHOLDS).select(*HOUSEHOLDS.columns),
        incoming.select(*HOUSEHOLDS.key).distinct(),
        HOUSEHOLDS.key,
        "left_semi",
        hot=census.hot_keys(HOUSEHOLDS, HOUSEHOLDS),
    )
    return multiset_difference(stored, incoming, "n_antes", "n_ahora")


def dictionary_edition_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries added, removed or changed by the second dictionary edition, with counts of affected values."""
    census = Census(spark, folder)
    key = ["campo", "codigo"]
    old = census.table(CODES).select(*key, struct("descripcion").alias("old"))
    new = build_code_edition(census.table(CODE_LINES)).select(
        *key, struct("descripcion").alias("new")
    )
    change_type = first_matching_route(
        {"added": isnull("old"), "removed": isnull("new")}, otherwise="changed"
    )
    changes = (
        old.join(new, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *key,
            change_type.alias("cambio"),
            col("old.descripcion").alias("antes"),
            col("new.descripcion").alias("ahora"),
        )
    )

    affected_columns = get_coded_columns_by_level(changes)
    counts = [
        code_counts(census.rows(level), affected_columns[level])
        for level in LEVELS
        if affected_columns[level]
    ]
    if not counts:
        return changes.withColumn("filas", lit(0).cast("bigint"))
    total_counts = union_all(counts).groupBy(*key).agg(F.sum("filas").alias("filas"))
    return changes.join(total_counts, key, "left").fillna({"filas": 0})
