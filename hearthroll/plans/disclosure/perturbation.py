"""Count perturbation with the cell key method (Fraser and Wooton, 2005), as an alternative to suppression.

Each person has a fixed random record key, and a cell's noise is derived from the sum of its record keys. The same
set of persons therefore gets the same count in every table, and repeated queries cannot average out the noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, least, lit, pmod, when, xxhash64

from hearthroll.functions.numbers import age_group
from hearthroll.layout import PERSONS
from hearthroll.session import output_folder
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import Census

MAX_NOISE = 3
# Counts below this value are never published.
MIN_PUBLISHED_COUNT = 3
# Each low bit of a cell key is one Bernoulli trial. The key modulo ``MIN_PUBLISHED_COUNT`` rounds small counts.
_CELL_KEY_RANGE = MIN_PUBLISHED_COUNT << 2 * MAX_NOISE


def perturbed_counts(
    persons: DataFrame, group_cols: Sequence[Column | str], secret: str
) -> DataFrame:
    """Count persons by ``group_cols``, adding unbiased noise of at most ``MAX_NOISE`` to each count.

    The noise is binomial, with a narrower range for the smallest cells. Results below ``MIN_PUBLISHED_COUNT`` are
    randomly rounded to that value or 0, preserving the mean. Zero counts are omitted, just like empty cells.
    """
    if not secret:
        raise ValueError(
            "Without a secret, anyone who has the ids can take the noise off"
        )
    count = F.count("*")
    cell_key = F.sum(pmod(xxhash64(lit(secret), *PERSONS.key), _CELL_KEY_RANGE))
    noise_bound = when(count <= MIN_PUBLISHED_COUNT, count).otherwise(
        least(count - MIN_PUBLISHED_COUNT, lit(MAX_NOISE))
    )
    noisy_count = (
        count
        + bit_count(cell_key % F.pow(2, 2 * noise_bound).cast("bigint"))
        - noise_bound
    )
    published_count = when(noisy_count >= MIN_PUBLISHED_COUNT, noisy_count).when(
        cell_key % MIN_PUBLISHED_COUNT < noisy_count, MIN_PUBLISHED_COUNT
    )
    return (
        persons.groupBy(*group_cols)
        .agg(published_count.alias("personas"))
        .filter("personas IS NOT NULL")
    )


def cell_key_perturbation(
    spark: SparkSession, folder: str, output: str | None = None, *, secret: str = ""
) -> DataFrame:
    """Publish perturbed person counts by commune, sex and five-year age group, without cell suppression.

    An explicit ``output`` requires a ``secret``, which must be the same for every table. Anyone with the secret and
    the ids can remove the noise. A trial run with neither argument derives a secret from all confidential responses.
    """
    persons = Census(spark, folder).identified(PERSONS)
    if not secret and not output:
        secret = str(
            persons.agg(
                F.sum(xxhash64(*PERSONS.columns).cast("decimal(38,0)"))
            ).first()[0]
        )
    table = perturbed_counts(
        persons, ["comuna", "sexo", age_group(5).alias("tramo")], secret
    )
    return write_parquet(table, f"{output_folder(spark, output)}/tabla_perturbada")
