"""Ingest late-arriving raw household files from census offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hearthroll.layout import HOUSEHOLDS
from hearthroll.operators.picks import latest_row_per_key
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.session import output_folder
from hearthroll.sinks.files import write_partitions
from hearthroll.sources.census import HOUSEHOLD_LINES, Census
from hearthroll.sources.delimited import ACCEPTED, parse_lines

# When a household has multiple lines, the latest by these columns is kept.
LINE_VERSION_COLUMNS = ("recibida", "id_linea")


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("estado") == ACCEPTED).drop("estado", "texto")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, raw text and rejection reason."""
    return parsed.filter(col("estado") != ACCEPTED).drop(*HOUSEHOLDS.columns)


def get_latest_households(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted line for each household."""
    lines = get_accepted_lines(parsed).select(
        *HOUSEHOLDS.key, *LINE_VERSION_COLUMNS, *HOUSEHOLDS.values
    )
    return latest_row_per_key(lines, HOUSEHOLDS.key, LINE_VERSION_COLUMNS)


def household_file_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse household lines into a typed table, quarantine rejects and return each line's status and values.

    Each line is parsed once. Both outputs are fully overwritten, so reruns are idempotent.
    """
    parsed = parse_lines(Census(spark, folder).table(HOUSEHOLD_LINES), HOUSEHOLDS)
    is_accepted = col("estado") == ACCEPTED
    routed = parsed.withColumns(
        {
            **{name: when(is_accepted, col(name)) for name in HOUSEHOLDS.columns},
            "texto": when(~is_accepted, col("texto")),
            "destino": when(is_accepted, HOUSEHOLDS.table).otherwise(QUARANTINE),
        }
    )
    path = f"{output_folder(spark, output)}/{HOUSEHOLD_LINES}"
    written = write_partitions(routed, path, "destino", [HOUSEHOLDS.table, QUARANTINE])
    return written.select("id_linea", "archivo", "estado", *HOUSEHOLDS.columns)
