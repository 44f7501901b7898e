"""Load variant that exports a single census operation type as JSON Lines instead of a table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthroll.functions.records import get_sections
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS, STREET_COUNT
from hearthroll.operators.joins import find_childless_parents
from hearthroll.plans.homes import with_dwelling, with_household
from hearthroll.plans.load.leftovers import DWELLING_ERRORS, HOUSEHOLD_ERRORS
from hearthroll.plans.load.person_rows import (
    split_household_sections,
    decode_nested_persons,
)
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.files import write_json_lines
from hearthroll.sources.census import Census

_HOUSEHOLD_VALUES = (*HOUSEHOLDS.values, "num_hogar")


def export_operation(
    spark: SparkSession, folder: str, output: str, operation_type: int, suffix: str = ""
) -> DataFrame:
    """Write the nested persons of one ``tipo_operativo`` and both joins' unmatched parents; return the persons.

    The filter is pushed down to all three scans. Nothing is quarantined: a null ID never matches, so a person
    with one may have no household and a parent with one is unmatched. Unmatched parents are written one line
    per row, because rows with a null ID have no key to group by.
    """
    census = Census(
        spark,
        folder,
        suffix=suffix,
        keep=col("tipo_operativo") == operation_type,
        verify=True,
    )
    codebook = census.codebook
    dwellings = census.rows(DWELLINGS).select(*DWELLINGS.columns)
    households = census.rows(HOUSEHOLDS).select(*HOUSEHOLDS.key, *_HOUSEHOLD_VALUES)
    persons = census.rows(PERSONS).select(*PERSONS.columns)

    nested = decode_nested_persons(
        with_household(census, persons, _HOUSEHOLD_VALUES, DWELLINGS.values), codebook
    )
    empty_dwellings = codebook.describe(
        find_childless_parents(dwellings, households, DWELLINGS.key), DWELLINGS
    )
    empty_households = with_dwelling(
        census,
        find_childless_parents(households, persons, HOUSEHOLDS.key),
        DWELLINGS.columns,
    )
    empty_households = codebook.describe(
        codebook.describe(empty_households, HOUSEHOLDS), DWELLINGS, within="vivienda"
    )

    written, *_ = run_concurrently(
        spark,
        partial(write_json_lines, nested, f"{output}/{PERSONS.table}"),
        partial(write_json_lines, empty_dwellings, f"{output}/{DWELLING_ERRORS}"),
        partial(write_json_lines, empty_households, f"{output}/{HOUSEHOLD_ERRORS}"),
    )
    return written


def street_operation_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the street count as JSON Lines, read its persons back and return them with columns split by section."""
    written = export_operation(
        spark, folder, output_folder(spark, output), STREET_COUNT
    )
    operation_column, *response_columns = HOUSEHOLDS.sections["general"]
    sections = {
        **get_sections(HOUSEHOLDS, located=True),
        "general": (operation_column, "num_hogar", *response_columns),
    }
    return split_household_sections(written, sections)
