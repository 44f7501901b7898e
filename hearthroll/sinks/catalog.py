"""Register stored data in the SQL catalog under a dataset and table name."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hearthroll import storage

# Default dataset when the caller specifies none, so that a trial run never replaces a table in use.
OWN_DATASET = "hearthroll"


def qualified_name(dataset: str, table: str) -> str:
    for identifier in (dataset, table):
        if not re.fullmatch(r"\w+", identifier, re.ASCII):
            raise ValueError(
                f"{identifier!r} is not a name of letters, digits and underscores"
            )
    return f"`{dataset}`.`{table}`"


def create_dataset(spark: SparkSession, dataset: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(dataset)} LOCATION {location(spark, folder)}"
    )


def publish(
    spark: SparkSession,
    dataset: str,
    table: str,
    folders: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Create or replace the view ``dataset.table`` over the given columns of the Parquet folders.

    Using a view swaps the data and the schema atomically, in a single catalog update.
    """
    select_list = ", ".join(map(_quote_identifier, columns))
    queries = (
        f"SELECT {select_list} FROM parquet.{_quote_identifier(storage.qualify_path(spark, folder))}"
        for folder in folders
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name(dataset, table)} AS {' UNION ALL '.join(queries)}"
    )


def location(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path as an escaped SQL string literal."""
    escaped = (
        storage.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
