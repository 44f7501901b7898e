"""Release real person records with k-anonymity over their quasi-identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from hearthroll.layout import PERSONS, SMALL_COUNT_THRESHOLD, SUPPRESSED
from hearthroll.operators.joins import salted_join
from hearthroll.session import materialize, output_folder
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import Census

# Quasi-identifiers, in suppression order.
QUASI_IDENTIFIERS = (
    "edad",
    "p27_nacionalidad",
    "p23_est_civil",
    "comuna",
    "provincia",
    "region",
    "sexo",
)
_COMMUNE_INDEX = QUASI_IDENTIFIERS.index("comuna")


def k_anonymous_person_release(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    k: int = SMALL_COUNT_THRESHOLD,
) -> DataFrame:
    """Suppress quasi-identifiers until each combination has at least ``k`` persons, and write the records without ids.

    At ``nivel`` n, the first n quasi-identifiers are suppressed. Each person is assigned the lowest level at which
    at least ``k`` still unassigned persons share their values. Persons who never qualify are withheld from the
    release. The result lists every person with their released quasi-identifiers, or nulls if withheld.
    """
    persons = materialize(Census(spark, folder).units(PERSONS))
    rare_combinations = _generalise_rare_combinations(persons, k).select(
        *QUASI_IDENTIFIERS, struct("nivel").alias("rare")
    )
    with_level = salted_join(
        persons, materialize(rare_combinations), QUASI_IDENTIFIERS, null_safe=True
    )
    with_level = with_level.withColumn("nivel", expr("IF(rare IS NULL, 0, rare.nivel)"))
    level = col("nivel")
    anonymised = with_level.withColumns(
        {
            name: when(level > index, SUPPRESSED).when(level <= index, col(name))
            for index, name in enumerate(QUASI_IDENTIFIERS)
        }
    )

    # Partition and sort by the value columns so that row order does not leak the ids.
    released = (
        anonymised.filter(level.isNotNull())
        .select(*PERSONS.values)
        .hint("rebalance", *PERSONS.values)
    )
    write_parquet(
        released.sortWithinPartitions(*PERSONS.values),
        f"{output_folder(spark, output)}/personas_anonimas",
    )
    return anonymised.select(
        *PERSONS.key,
        "nivel",
        *(name for name in PERSONS.values if name in QUASI_IDENTIFIERS),
    )


def _generalise_rare_combinations(persons: DataFrame, k: int) -> DataFrame:
    """Return the quasi-identifier combinations with fewer than ``k`` persons, each with its suppression level."""

    def assign_levels(combinations: DataFrame, levels: range) -> DataFrame:
        for level in levels:
            unassigned_count = F.sum(when(isnull("nivel"), col("count"))).over(
                Window.partitionBy(*QUASI_IDENTIFIERS[level:])
            )
            combinations = combinations.withColumn(
                "nivel", coalesce("nivel", when(unassigned_count >= k, level))
            )
        return combinations

    rare_combinations = (
        persons.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .filter(col("count") < k)
        .withColumn("nivel", lit(None).cast("int"))
    )
    within_commune = materialize(
        assign_levels(
            rare_combinations.repartition(*QUASI_IDENTIFIERS[_COMMUNE_INDEX:]),
            range(1, _COMMUNE_INDEX + 1),
        )
    )
    # Fewer than k persons per commune and sex remain unassigned for the coarser levels.
    across_communes = assign_levels(
        within_commune.filter("nivel IS NULL"),
        range(_COMMUNE_INDEX + 1, len(QUASI_IDENTIFIERS) + 1),
    )
    return within_commune.filter("nivel IS NOT NULL").unionByName(across_communes)
