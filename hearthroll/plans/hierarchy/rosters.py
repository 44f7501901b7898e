"""Collect household members into roster arrays and explode them back into person rows.

A collective household can be arbitrarily large, so each array covers one block of 1,000 person IDs.
A typical household fits in a single block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size, struct

from hearthroll.functions.numbers import floor_div
from hearthroll.functions.records import get_sections, split_list
from hearthroll.layout import HOUSEHOLDS, LOCATION, PERSONS, PRIVATE
from hearthroll.operators.lists import group_rows, explode_groups
from hearthroll.operators.ordering import with_window_stats
from hearthroll.sources.census import Census

BLOCK_SIZE = 1000
ROSTER_KEY = (*HOUSEHOLDS.key, "bloque")


def assign_blocks(persons: DataFrame) -> DataFrame:
    """Add ``bloque``, the roster block that each person belongs to."""
    return persons.withColumn("bloque", floor_div(col("id_persona"), BLOCK_SIZE))


def build_rosters(persons: DataFrame) -> DataFrame:
    """Group ``assign_blocks`` output into sorted ``personas`` arrays of the non-key columns, with size ``n``."""
    member = struct(*persons.drop(*ROSTER_KEY).columns)
    return group_rows(persons, ROSTER_KEY, "personas", member).withColumn(
        "n", size("personas").cast("bigint")
    )


def explode_rosters(
    rosters: DataFrame, block_sizes: DataFrame, sample_of: DataFrame | None = None
) -> DataFrame:
    """Return one row per member, with their position (``posicion``) in a household of size ``n_miembros``.

    ``block_sizes`` holds the key and size ``n`` of every block and is used to compute its offset in the household.
    """
    block_stats = with_window_stats(
        block_sizes, HOUSEHOLDS.key, ["bloque"], weight=col("n"), sample_of=sample_of
    )
    multi_block_offsets = block_stats.filter(col("total") > col("n")).select(
        *ROSTER_KEY, "preceding", "total"
    )
    members = explode_groups(
        rosters.join(multi_block_offsets, list(ROSTER_KEY), "left"),
        "personas",
        "_position",
    )
    return members.withColumns(
        {
            "posicion": (coalesce("preceding", lit(0)) + col("_position")).cast("int"),
            "n_miembros": coalesce("total", "n").cast("int"),
        }
    ).drop("bloque", "n", "preceding", "total", "_position")


def household_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's members as sorted arrays of raw codes, one row per block of 1,000 person IDs."""
    rosters = build_rosters(
        assign_blocks(
            Census(spark, folder).identified(PERSONS).select(*PERSONS.columns)
        )
    )
    sections = get_sections(PERSONS, ids=("id_persona",))
    return rosters.select(
        *ROSTER_KEY, "n", *split_list("personas", "personas", sections)
    )


def roster_members_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Explode private household rosters into decoded person rows, keeping each member's roster position."""
    census = Census(spark, folder, keep=col("tipo_operativo") == PRIVATE)
    # Prune the columns after edad: they are not in the output and sorting on them does not affect it.
    persons = assign_blocks(
        census.identified(PERSONS).select(
            *PERSONS.columns[: PERSONS.columns.index("edad") + 1]
        )
    )
    block_sizes = persons.groupBy(*ROSTER_KEY).agg(count("*").alias("n"))
    members = explode_rosters(build_rosters(persons), block_sizes, sample_of=persons)
    return census.codebook.describe(members, PERSONS).select(
        *HOUSEHOLDS.key,
        "posicion",
        "n_miembros",
        "id_persona",
        "parentesco",
        "sexo",
        "edad",
        LOCATION,
    )
