"""Quarantine rows that are missing a required id and would otherwise fail the load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthroll.functions.keys import is_key_complete, null_key_names, pad_key_columns
from hearthroll.layout import LEVELS, PERSONS, Level
from hearthroll.operators.groups import union_all
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import Census

QUARANTINE = "cuarentena"


def write_rejects(census: Census, level: Level, output: str) -> DataFrame:
    """Write a level's rejected rows with all columns, listing their null key columns in ``faltan``."""
    rejected_df = (
        census.rows(level)
        .filter(~is_key_complete(level.key))
        .withColumn("faltan", null_key_names(level.key))
    )
    return write_parquet(rejected_df, f"{output}/{QUARANTINE}/{level.table}")


def required_id_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine dwellings, households and persons with a null id, and report which ids each row is missing."""
    census, output = Census(spark, folder), output_folder(spark, output)
    rejected_dfs = run_concurrently(
        spark, *(partial(write_rejects, census, level, output) for level in LEVELS)
    )
    return union_all(
        [
            df.select(
                lit(level.table).alias("tabla"),
                *pad_key_columns(level.key, PERSONS.key),
                "comuna",
                "tipo_operativo",
                "faltan",
            )
            for level, df in zip(LEVELS, rejected_dfs)
        ]
    )
