"""Data quality checks for values missing from the data dictionaries. Values are aggregated before validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, regexp_extract

from hearthroll.functions.numbers import floor_div
from hearthroll.layout import LEVELS, PERSONS, TERRITORY, Level, column_type
from hearthroll.operators.counts import (
    get_coded_columns_by_level,
    code_counts,
    value_counts,
)
from hearthroll.operators.groups import union_all
from hearthroll.sources.census import CODE_LINES, CODES, Census
from hearthroll.sources.editions import build_code_edition

_RANGE_PATTERN = r"\A([0-9]{1,9}):([0-9]{1,9})\z"


def _counts_by_table(
    census: Census,
    columns: Mapping[Level, Sequence[str]],
    count_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    table_counts = [
        count_fn(census.rows(level), names).select(lit(level.table).alias("tabla"), "*")
        for level, names in columns.items()
        if names
    ]
    return (
        union_all(table_counts)
        if table_counts
        else _counts_by_table(census, {PERSONS: ["edad"]}, count_fn).limit(0)
    )


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes missing from the dictionary, with their row count and share of the table.

    ``edad`` is excluded because the dictionary defines it as a range and it is published as a number.
    """
    census = Census(spark, folder)
    dictionary = census.table(CODES)
    counts = _counts_by_table(
        census,
        get_coded_columns_by_level(dictionary.filter(col("campo") != "edad")),
        code_counts,
    )
    # One row per column, so the broadcast size is bounded regardless of column cardinality.
    totals = counts.groupBy("tabla", "campo").agg(F.sum("filas").alias("total"))
    unknown = counts.join(dictionary, ["campo", "codigo"], "left_anti").join(
        broadcast(totals), ["tabla", "campo"]
    )
    return unknown.select(
        *counts.columns, (col("filas") / col("total")).alias("proporcion")
    )


def range_code_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric values outside the ranges (e.g. ``0:85``) declared in the second dictionary edition.

    Individually listed values, such as a -66 entry, are also valid.
    """
    census = Census(spark, folder)
    low, high = (
        regexp_extract("codigo", _RANGE_PATTERN, group_index).try_cast("bigint")
        for group_index in (1, 2)
    )
    entries = build_code_edition(census.table(CODE_LINES)).select(
        "campo", "codigo", low.alias("low"), high.alias("high")
    )
    range_cols = get_coded_columns_by_level(entries.filter(isnotnull("low")))
    int_cols = {
        level: [name for name in names if column_type(name) != "string"]
        for level, names in range_cols.items()
    }

    counts = _counts_by_table(census, int_cols, value_counts).filter(isnotnull("valor"))
    matches_entry = (col("campo") == col("entry")) & (
        col("valor").between(col("low"), col("high"))
        | (col("valor").cast("string") == col("codigo"))
    )
    return counts.join(
        entries.withColumnRenamed("campo", "entry"), matches_entry, "left_anti"
    )


def territory_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the territory code combinations that contain an unknown code or violate the hierarchy.

    A commune code must start with its province code, and a province code with its region code.
    """
    census = Census(spark, folder)
    territories = union_all(
        [
            census.rows(level)
            .groupBy(*TERRITORY)
            .agg(count("*").alias("filas"), lit(level.table).alias("tabla"))
            for level in LEVELS
        ]
    )
    for level in TERRITORY:
        territories = census.codebook.listed(
            territories, level, {f"_listed_{level}": level}
        )

    region, province, commune = (col(name) for name in TERRITORY)
    has_all_codes = region.isNotNull() & province.isNotNull() & commune.isNotNull()
    flags = {f"sin_{level}": ~col(f"_listed_{level}") for level in TERRITORY}
    flags["incoherente"] = has_all_codes & (
        (province != floor_div(commune, 100)) | (region != floor_div(province, 10))
    )
    return (
        territories.withColumns(flags)
        .filter(" OR ".join(flags))
        .select("tabla", *TERRITORY, *flags, "filas")
    )
