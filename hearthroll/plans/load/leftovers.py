"""The load's two error outputs: parent records excluded from the person table because they have no children.

Each output has one JSON line per key, containing both sides of the join: the input parent rows for that key,
decoded but not cleaned, and an empty list of children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct

from hearthroll.functions.records import get_sections, split_list, split_record
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS, Level
from hearthroll.operators.joins import salted_join, split_by_keys
from hearthroll.operators.lists import group_rows
from hearthroll.plans.homes import with_dwelling
from hearthroll.plans.load.monitoring import JoinKeyCounts
from hearthroll.session import output_folder
from hearthroll.sinks.files import write_json_lines
from hearthroll.sources.census import Census

DWELLING_ERRORS = "errores/viviendas_sin_hogar"
HOUSEHOLD_ERRORS = "errores/hogares_sin_personas"


def write_dwelling_errors(
    census: Census, tally: JoinKeyCounts, output: str
) -> DataFrame:
    dwellings = census.codebook.describe(
        _filter_by_keys(census, DWELLINGS, tally.childless_keys()), DWELLINGS
    )
    return write_json_lines(
        _group_childless_rows(dwellings, DWELLINGS, "viviendas", HOUSEHOLDS),
        f"{output}/{DWELLING_ERRORS}",
    )


def write_household_errors(
    census: Census, tally: JoinKeyCounts, output: str
) -> DataFrame:
    keys = tally.childless_keys()
    raw_df = with_dwelling(
        census,
        _filter_by_keys(census, HOUSEHOLDS, keys),
        DWELLINGS.columns,
        wanted=keys,
    )
    decoded_df = census.codebook.describe(
        census.codebook.describe(raw_df, HOUSEHOLDS), DWELLINGS, within=DWELLINGS.record
    )
    return write_json_lines(
        _group_childless_rows(decoded_df, HOUSEHOLDS, "hogar_vivienda", PERSONS),
        f"{output}/{HOUSEHOLD_ERRORS}",
    )


def _filter_by_keys(census: Census, level: Level, keys: DataFrame) -> DataFrame:
    """Return a level's rows matching ``keys``. ``_raw`` holds their raw codes, used to sort rows within a key."""
    parents, _ = split_by_keys(
        census.identified(level).select(*level.columns), keys, level.key
    )
    matched_df = salted_join(
        parents, keys, level.key, "left_semi", hot=census.hot_keys(level, level)
    )
    return matched_df.withColumn("_raw", struct(*level.values))


def _group_childless_rows(
    df: DataFrame, level: Level, output_col: str, child_level: Level
) -> DataFrame:
    row_struct = struct(*df.drop("_raw").columns)
    grouped_df = group_rows(df, level.key, output_col, row_struct, order=col("_raw"))
    return grouped_df.withColumn(child_level.table, array().cast("array<string>"))


def dwellings_without_household(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the dwellings that no household references (mostly vacant), one record per key."""
    census = Census(spark, folder)
    errors_df = write_dwelling_errors(
        census,
        JoinKeyCounts.of(census, DWELLINGS, HOUSEHOLDS),
        output_folder(spark, output),
    )
    sections = get_sections(DWELLINGS, ids=DWELLINGS.key, located=True)
    return errors_df.select(
        *DWELLINGS.key, *split_list("viviendas", "viviendas", sections)
    )


def households_without_person(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the households that no person references, one record per key with the dwelling nested."""
    census = Census(spark, folder)
    errors_df = write_household_errors(
        census,
        JoinKeyCounts.of(census, HOUSEHOLDS, PERSONS),
        output_folder(spark, output),
    )
    household_sections = get_sections(
        HOUSEHOLDS, ids=("id_hogar", "id_vivienda"), located=True
    )
    return errors_df.withColumn(
        "vivienda", col("hogar_vivienda")[0]["vivienda"]
    ).select(
        *HOUSEHOLDS.key,
        *split_list("hogar_vivienda", "hogar", household_sections),
        *split_record(
            "vivienda",
            "vivienda",
            get_sections(DWELLINGS, ids=DWELLINGS.key, located=True),
        ),
    )
