"""Item nonresponse adjustments: raking and hot-deck imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)

from hearthroll.functions.numbers import age_group, is_age_in_range, broad_age_group
from hearthroll.layout import ADULT_AGE, FEMALE, MALE, NO_ANSWER, PERSONS
from hearthroll.operators.iteration import rake
from hearthroll.operators.ordering import with_window_stats
from hearthroll.sources.census import Census

RAKING_ITERATIONS = 20
MARITAL_CODES = (1, 8)


def nonresponse_raking(spark: SparkSession, folder: str) -> DataFrame:
    """Weight respondents to the religion question to match the adult marginals for region, sex and age group.

    Everyone in the same region, sex and age cell shares one weight (``peso``), so raking runs on cell counts.
    """
    persons = Census(spark, folder).identified(PERSONS)
    adults = persons.filter(
        isnotnull("region")
        & col("sexo").isin(MALE, FEMALE)
        & is_age_in_range(ADULT_AGE)
    )
    cell_counts = adults.groupBy(
        "region", "sexo", broad_age_group().alias("tramo")
    ).agg(
        count("*").alias("adultos"),
        count_if(col("p31_religion") > 0).alias("respuestas"),
    )
    weighted = rake(
        cell_counts,
        ["region", "sexo", "tramo"],
        "adultos",
        "respuestas",
        RAKING_ITERATIONS,
    )
    return weighted.withColumnRenamed("weight", "peso")


def hot_deck_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each adult's missing marital status from a similar person and return it with the donor's key.

    The donor is the nearest preceding respondent by key in the same commune, sex and ten-year age group, falling
    back to the nearest following one. IDs are assigned in street order, so the donor is likely to be a neighbour.
    """
    census = Census(spark, folder)
    marital_status = col("p23_est_civil")
    is_donor = marital_status.between(*MARITAL_CODES)
    is_missing = marital_status == NO_ANSWER

    def select_candidates(persons: DataFrame) -> DataFrame:
        return persons.filter(
            is_age_in_range(ADULT_AGE) & (is_donor | is_missing)
        ).withColumn("decade", age_group(10))

    neighbours = with_window_stats(
        select_candidates(
            census.units(PERSONS, "comuna", "sexo", "edad", "p23_est_civil")
        ),
        ["comuna", "sexo", "decade"],
        PERSONS.key,
        carry=when(
            is_donor, struct(marital_status, struct(*PERSONS.key).alias("donante"))
        ),
        sample_of=select_candidates(census.identified(PERSONS)),
    )
    imputed = neighbours.filter(is_missing).withColumn(
        "gift", coalesce("previous", "following")
    )
    return imputed.select(*PERSONS.key, "gift.p23_est_civil", "gift.donante")
