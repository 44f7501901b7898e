"""Decoded dwelling, household and person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthroll.functions.records import (
    without_wholestage_codegen,
    get_sections,
    split_record,
)
from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LOCATION,
    NOT_ASKED,
    PERSONS,
    PLACE_COLUMNS,
)
from hearthroll.operators.codebook import description_lookup
from hearthroll.operators.lookup import Dictionary, Lookup
from hearthroll.plans.homes import with_dwelling
from hearthroll.sources.census import CODE_LINES, Census
from hearthroll.sources.editions import build_code_edition


def dwellings_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return all dwelling rows, including vacant ones, with code descriptions and place names."""
    census = Census(spark, folder)
    return census.codebook.describe(
        census.rows(DWELLINGS).select(*DWELLINGS.columns), DWELLINGS
    )


def households_with_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """Left join household rows to their dwelling and decode both. Dwelling columns are null when unmatched."""
    census = Census(spark, folder)
    nested = with_dwelling(
        census,
        census.identified(HOUSEHOLDS).select(*HOUSEHOLDS.columns),
        DWELLINGS.columns,
    )
    decoded = census.codebook.describe(
        census.codebook.describe(nested, HOUSEHOLDS), DWELLINGS, within="vivienda"
    )
    sections = get_sections(DWELLINGS, ids=DWELLINGS.key, located=True)
    return decoded.select(
        *HOUSEHOLDS.columns, LOCATION, *split_record("vivienda", "vivienda", sections)
    )


def persons_decoded_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return all person rows with every question decoded using the second, extended edition of the dictionary.

    Places of residence, birth or work that are missing from that edition fall back to the place lookup table.
    """
    census = Census(spark, folder)
    columns = [
        name for name in PERSONS.all_columns if name not in ("region", "provincia")
    ]
    persons = census.places.look_up(
        census.rows(PERSONS).select(*columns),
        {
            f"_place_{name}": Lookup("lugar", name, col(name).cast("string"))
            for name in PLACE_COLUMNS
        },
    )
    lookups = {
        name: (
            Lookup(name, name, col(f"_place_{name}"), NOT_ASKED)
            if name in PLACE_COLUMNS
            else description_lookup(name)
        )
        for name in PERSONS.coded(columns)
    }
    decoded = Dictionary(build_code_edition(census.table(CODE_LINES))).look_up(
        persons, lookups
    )
    return decoded.withColumn(
        "comuna", without_wholestage_codegen(col("comuna"))
    ).select(*columns)
