"""Census levels deduplicated or cogrouped by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hearthroll.functions.records import get_sections, split_list, split_record
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS
from hearthroll.operators.lists import cogroup
from hearthroll.operators.picks import min_row_per_key
from hearthroll.plans.homes import build_unit_records
from hearthroll.sources.census import Census


def dwelling_household_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Cogroup dwellings and households into sorted arrays, one row per ``id_vivienda``, including the null key."""
    census = Census(spark, folder)
    tables = {
        level.table: census.rows(level).select(*level.columns)
        for level in (DWELLINGS, HOUSEHOLDS)
    }
    return cogroup(tables, DWELLINGS.key).select(
        *DWELLINGS.key,
        *split_list("viviendas", "viviendas", get_sections(DWELLINGS, ids=())),
        *split_list("hogares", "hogares", get_sections(HOUSEHOLDS, ids=("id_hogar",))),
    )


def first_household_per_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first household of each dwelling, joined to that dwelling.

    ``descartados`` counts the remaining households, which a one-to-one join of the two levels would drop.
    """
    census = Census(spark, folder)
    dropped_count = (count("*") - 1).alias("descartados")
    first_households = min_row_per_key(
        census.units(HOUSEHOLDS), DWELLINGS.key, also=[dropped_count]
    )
    # Both sides have one row per dwelling and are already partitioned by the join key.
    joined = first_households.join(
        build_unit_records(census, DWELLINGS, DWELLINGS.values),
        list(DWELLINGS.key),
        "left",
    )
    dwelling_columns = split_record(
        "vivienda", "vivienda", get_sections(DWELLINGS, ids=())
    )
    return joined.select(
        *HOUSEHOLDS.key, *HOUSEHOLDS.values, *dwelling_columns, "descartados"
    )


def persons_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate persons, keeping the minimum row per key and the key's input row count in ``n_filas``."""
    persons = Census(spark, folder).identified(PERSONS)
    return min_row_per_key(
        persons, PERSONS.key, PERSONS.values, also=[count("*").alias("n_filas")]
    )
