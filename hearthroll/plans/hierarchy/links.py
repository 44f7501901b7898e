"""Joins and referential integrity checks from persons to their households and dwellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from hearthroll.functions.keys import is_key_complete, key_to_string
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS
from hearthroll.operators.groups import first_matching_route
from hearthroll.operators.joins import salted_join
from hearthroll.operators.picks import min_row_per_key
from hearthroll.session import output_folder
from hearthroll.sinks.files import write_partitions
from hearthroll.sources.census import Census


def person_link_routing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each person to one of four partitions by referential integrity status and return their ``ruta``.

    The routes are missing_id, no_household, no_dwelling and linked; the first match is used.
    """
    census = Census(spark, folder)
    dwellings = (
        census.identified(DWELLINGS)
        .select(*DWELLINGS.key)
        .distinct()
        .withColumn("_dwelling", lit(True))
    )
    households = (
        census.identified(HOUSEHOLDS)
        .select(*HOUSEHOLDS.key)
        .distinct()
        .withColumn("_household", lit(True))
    )
    parent_keys = salted_join(
        households, dwellings, DWELLINGS.key, hot=census.hot_keys(HOUSEHOLDS, DWELLINGS)
    )
    persons = census.rows(PERSONS)
    joined = salted_join(
        persons, parent_keys, HOUSEHOLDS.key, hot=census.hot_keys(PERSONS, HOUSEHOLDS)
    )

    error_routes = {
        "missing_id": ~is_key_complete(PERSONS.key),
        "no_household": isnull("_household"),
        "no_dwelling": isnull("_dwelling"),
    }
    routed = joined.select(
        *persons.columns,
        first_matching_route(error_routes, otherwise="linked").alias("ruta"),
    )
    written = write_partitions(
        routed,
        f"{output_folder(spark, output)}/rutas",
        "ruta",
        [*error_routes, "linked"],
    )
    return written.select(*PERSONS.key, "comuna", "ruta")


def null_safe_key_link(spark: SparkSession, folder: str) -> DataFrame:
    """Join persons to households with null-safe equality, so null IDs match as they would in string keys.

    Each person gets the number of matching household rows and the commune and household type of the minimum row.
    """
    census = Census(spark, folder)
    households = min_row_per_key(
        census.rows(HOUSEHOLDS),
        HOUSEHOLDS.key,
        ["comuna", "tipologia_hogar"],
        also=[count("*").alias("n_filas")],
    )
    persons = census.rows(PERSONS).select(*PERSONS.key)
    joined = salted_join(
        persons,
        households,
        HOUSEHOLDS.key,
        hot=census.hot_keys(PERSONS, HOUSEHOLDS),
        null_safe=True,
    )
    return joined.select(
        key_to_string(HOUSEHOLDS.key).alias("clave"),
        "id_persona",
        coalesce("n_filas", lit(0)).alias("n_filas"),
        col("comuna").alias("comuna_hogar"),
        "tipologia_hogar",
    )
