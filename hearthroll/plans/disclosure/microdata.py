"""Re-identification risk metrics and sampling for public-use microdata."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, xxhash64

from hearthroll.functions.numbers import sum_if
from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LEVELS,
    PERSONS,
    SMALL_COUNT_THRESHOLD,
    Level,
)
from hearthroll.operators.joins import salted_join
from hearthroll.operators.ordering import with_window_stats
from hearthroll.operators.picks import min_row_per_key
from hearthroll.session import materialize, output_folder, run_concurrently
from hearthroll.sinks.files import write_units
from hearthroll.sources.census import Census
from hearthroll.storage import require_distinct_paths

# Attributes an outsider could already know about a person, and the attribute they must not be able to infer.
KNOWN_QUASI_IDENTIFIERS = (
    "comuna",
    "sexo",
    "edad",
    "p23_est_civil",
    "p27_nacionalidad",
)
SENSITIVE_ATTRIBUTE = "p31_religion"


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons in each commune whose combination of quasi-identifiers is unique or rare.

    ``expuestas`` counts persons exposed to attribute disclosure: they are not unique, but everyone in their
    equivalence class reports the same religion. ``riesgo`` is the mean re-identification probability.
    """
    equivalence_classes = (
        Census(spark, folder)
        .units(PERSONS, *KNOWN_QUASI_IDENTIFIERS, SENSITIVE_ATTRIBUTE)
        .groupBy(*KNOWN_QUASI_IDENTIFIERS)
        .agg(
            count("*").alias("size"),
            expr(
                f"count_if({SENSITIVE_ATTRIBUTE} > 0) = count(*) AND min({SENSITIVE_ATTRIBUTE}) = max({SENSITIVE_ATTRIBUTE}) AS alike"
            ),
        )
    )
    class_size = col("size")
    return equivalence_classes.groupBy("comuna").agg(
        F.sum(class_size).alias("personas"),
        count("*").alias("clases"),
        count_if(class_size == 1).alias("unicas"),
        sum_if(class_size < SMALL_COUNT_THRESHOLD, "size").alias("raras"),
        sum_if((class_size > 1) & col("alike"), "size").alias("expuestas"),
        F.min(class_size).alias("k_minimo"),
        (count("*") / F.sum(class_size)).alias("riesgo"),
    )


def dwelling_sample(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of dwellings (5% by default), stratified by region, with all their households and persons.

    Dwellings are ranked by a hash of their id, so the sample is deterministic. The three tables keep their
    input names, so adding the dictionaries makes the output a valid input folder. Returns the sampled
    dwellings with their weights and sizes.
    """
    census, output = Census(spark, folder), output_folder(spark, output)
    require_distinct_paths(spark, folder, output)
    sampling_hash = xxhash64(*DWELLINGS.key, lit(seed))
    ranked = with_window_stats(
        census.units(DWELLINGS, "region").withColumn("ticket", sampling_hash),
        ["region"],
        ["ticket", *DWELLINGS.key],
        sample_of=census.identified(DWELLINGS).withColumn("ticket", sampling_hash),
    ).withColumn("quota", expr(f"(total + {one_in - 1}) div {one_in}"))
    sampled_dwellings = materialize(
        ranked.filter("preceding < quota").selectExpr(
            *DWELLINGS.key, "region", "total / quota AS peso"
        )
    )

    def write_sample(level: Level) -> DataFrame:
        df = census.identified(level)
        hot_keys = census.hot_keys(level, DWELLINGS)
        sampled_df = salted_join(
            df,
            sampled_dwellings.select(*DWELLINGS.key),
            DWELLINGS.key,
            "left_semi",
            hot=hot_keys,
        )
        return write_units(
            min_row_per_key(sampled_df, level.key).select(*df.columns), level, output
        )

    samples_by_level = dict(
        zip(
            LEVELS,
            run_concurrently(
                spark, *(partial(write_sample, level) for level in LEVELS)
            ),
        )
    )
    for level, count_col in ((HOUSEHOLDS, "n_hogares"), (PERSONS, "n_personas")):
        sizes = (
            samples_by_level[level]
            .groupBy(*DWELLINGS.key)
            .agg(count("*").alias(count_col))
        )
        sampled_dwellings = sampled_dwellings.join(
            sizes, list(DWELLINGS.key), "left"
        ).fillna({count_col: 0})
    return sampled_dwellings
