"""Load new editions of the code and territory dictionaries.

Each cleaned edition is written under the name that ``Census`` reads, so it can be copied to an input folder as is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from hearthroll.operators.groups import first_matching_route
from hearthroll.operators.joins import salted_join
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.files import write_parquet
from hearthroll.sources import editions
from hearthroll.sources.census import (
    CODE_LINES,
    CODES,
    TERRITORIES,
    TERRITORY_LINES,
    Census,
)
from hearthroll.storage import require_distinct_paths


def load_code_edition(lines: DataFrame, output: str) -> DataFrame:
    """Write the code dictionary from numbered raw lines, quarantine malformed ones and return each line's status."""
    parsed = editions.parse_code_lines(lines)
    malformed = parsed.filter(col("estado") == "malformed").select("numero", "texto")
    run_concurrently(
        lines.sparkSession,
        partial(
            write_parquet,
            editions.build_code_edition(lines),
            f"{output}/{CODES}.parquet",
        ),
        partial(write_parquet, malformed, f"{output}/{QUARANTINE}/{CODE_LINES}"),
    )
    key = ["campo", "codigo"]
    last_lines = parsed.groupBy(*key).agg(F.max("numero").alias("last"))
    status = when(col("numero") < col("last"), "superseded").otherwise(col("estado"))
    return salted_join(parsed, last_lines, key).select(
        "numero", status.alias("estado"), *editions.CODE_FIELDS
    )


def load_territory_edition(
    lines: DataFrame, current: DataFrame, output: str
) -> DataFrame:
    """Write territory names from numbered raw lines, quarantine invalid ones and return a diff against ``current``."""
    invalid = (
        editions.parse_territory_lines(lines)
        .filter(~col("valida"))
        .select("numero", "texto")
    )
    edition, _ = run_concurrently(
        lines.sparkSession,
        partial(
            write_parquet,
            editions.build_territory_edition(lines),
            f"{output}/{TERRITORIES}.parquet",
        ),
        partial(write_parquet, invalid, f"{output}/{QUARANTINE}/{TERRITORY_LINES}"),
    )
    change_type = first_matching_route(
        {
            "added": isnull("anterior"),
            "removed": isnull("territorio"),
            "renamed": col("territorio") != col("anterior"),
        },
        otherwise="same",
    )
    joined = edition.join(
        current.withColumnRenamed("territorio", "anterior"),
        ["codigo", "division"],
        "full",
    )
    return joined.withColumn("cambio", change_type)


def code_dictionary_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the hand-edited code dictionary and report each line as ok, superseded, malformed or blank."""
    census = Census(spark, folder)
    output = output_folder(spark, output)
    require_distinct_paths(spark, folder, output)
    return load_code_edition(census.table(CODE_LINES), output)


def territory_dictionary_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the new edition of the territory names and report each as added, removed, renamed or unchanged."""
    census = Census(spark, folder)
    output = output_folder(spark, output)
    require_distinct_paths(spark, folder, output)
    return load_territory_edition(
        census.table(TERRITORY_LINES), census.table(TERRITORIES), output
    )
