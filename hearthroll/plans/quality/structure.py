"""Consistency checks on keys, locations and declared counts across dwellings, households and persons."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hearthroll.functions.keys import names_where, pad_key_columns
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, LEVELS, PERSONS, Level
from hearthroll.operators.counts import count_distinct_per_parent
from hearthroll.operators.groups import union_all
from hearthroll.operators.joins import salted_join
from hearthroll.plans.homes import with_household
from hearthroll.session import materialize, run_concurrently
from hearthroll.sources.census import Census


def cross_level_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Count persons whose household or dwelling is in a different commune, by commune and operation type."""
    census = Census(spark, folder)
    persons = census.identified(PERSONS).select(
        *HOUSEHOLDS.key, "comuna", "tipo_operativo"
    )
    return (
        with_household(census, persons, ["comuna"], ["comuna"])
        .groupBy("comuna", "tipo_operativo")
        .agg(
            count("*").alias("personas"),
            count("hogar").alias("con_hogar"),
            count("vivienda").alias("con_vivienda"),
            expr(
                "count_if(hogar IS NOT NULL AND hogar.comuna IS DISTINCT FROM comuna) AS difiere_hogar"
            ),
            expr(
                "count_if(vivienda IS NOT NULL AND vivienda.comuna IS DISTINCT FROM hogar.comuna) AS difiere_vivienda"
            ),
        )
    )


def declared_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dwellings whose declared person or household counts differ from the actual counts."""
    census = Census(spark, folder)
    dwellings = census.units(DWELLINGS, "comuna", "cant_per", "cant_hog")
    for level, count_col in ((PERSONS, "n_personas"), (HOUSEHOLDS, "n_hogares")):
        actual_counts = count_distinct_per_parent(
            census.identified(level), level, DWELLINGS, count_col
        )
        dwellings = dwellings.join(actual_counts, list(DWELLINGS.key), "left").fillna(
            {count_col: 0}
        )
    differences = {
        "dif_personas": col("n_personas") - col("cant_per"),
        "dif_hogares": col("n_hogares") - col("cant_hog"),
    }
    return dwellings.withColumns(differences).filter(
        "dif_personas != 0 OR dif_hogares != 0"
    )


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys at each level, with their number of distinct versions and conflicting columns."""
    census = Census(spark, folder)
    return union_all(
        run_concurrently(
            spark, *(partial(_find_duplicate_keys, census, level) for level in LEVELS)
        )
    )


def _find_duplicate_keys(census: Census, level: Level) -> DataFrame:
    # Duplicates are rare, so find them using the key columns alone and compare only their rows.
    df = census.identified(level)
    duplicate_keys = materialize(
        df.groupBy(*level.key).count().filter(col("count") > 1).select(*level.key)
    )
    duplicate_rows = salted_join(
        df, duplicate_keys, level.key, "left_semi", hot=census.hot_keys(level, level)
    )
    versions = duplicate_rows.groupBy(*df.columns).count()

    value_cols = [name for name in df.columns if name not in level.key]
    # A column conflicts if it has multiple distinct values, or is null in only some versions.
    conflict_template = "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))"
    conflicting_cols = names_where(
        {name: expr(conflict_template.format(name)) for name in value_cols}
    )
    key_stats = versions.groupBy(*level.key).agg(
        F.sum("count").alias("filas"),
        count("*").alias("versiones"),
        conflicting_cols.alias("columnas"),
    )
    return key_stats.select(
        lit(level.table).alias("tabla"),
        *pad_key_columns(level.key, PERSONS.key),
        "filas",
        "versiones",
        "columnas",
    )
