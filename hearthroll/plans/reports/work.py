"""Labour force and industry reports."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from hearthroll.functions.numbers import is_age_in_range
from hearthroll.layout import (
    ADULT_AGE,
    EMPLOYED,
    FEMALE,
    INACTIVE,
    MALE,
    PERSONS,
    SEEKING_WORK,
)
from hearthroll.sources.census import Census

YOUTH_AGES = (15, 24)


def labour_force_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute participation, unemployment and youth unemployment rates and the gender gap per commune.

    Includes only adults with a reported labour force status. ``brecha`` is male minus female participation.
    """
    status = col("sit_fuerza_trabajo")
    persons = Census(spark, folder).identified(PERSONS)
    adults = persons.filter(
        is_age_in_range(ADULT_AGE) & status.isin(EMPLOYED, SEEKING_WORK, INACTIVE)
    )

    is_active = status != INACTIVE
    is_unemployed = status == SEEKING_WORK
    is_youth = is_age_in_range(*YOUTH_AGES)
    male_rate, female_rate = (
        avg(when(col("sexo") == sex, is_active.cast("int"))) for sex in (MALE, FEMALE)
    )
    return adults.groupBy("comuna").agg(
        count("*").alias("adultos"),
        count_if(is_active).alias("activos"),
        avg(is_active.cast("int")).alias("participacion"),
        try_divide(count_if(is_unemployed), count_if(is_active)).alias("desempleo"),
        try_divide(
            count_if(is_youth & is_unemployed), count_if(is_youth & is_active)
        ).alias("desempleo_juvenil"),
        (male_rate - female_rate).alias("brecha"),
    )


def industry_location_quotients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute location quotients: each industry's share of regional employment divided by its national share.

    Industries are the single uppercase letter codes in ``cod_caenes``. Workers with any other code are excluded.
    """
    persons = Census(spark, folder).identified(PERSONS)
    workers = persons.filter(
        (col("sit_fuerza_trabajo") == EMPLOYED)
        & col("cod_caenes").isin(*ascii_uppercase)
    )
    counts = workers.groupBy("region", col("cod_caenes").alias("rama")).agg(
        count("*").alias("ocupados")
    )

    regional_share = col("ocupados") / F.sum("ocupados").over(
        Window.partitionBy("region")
    )
    national_share = (
        F.sum("ocupados").over(Window.partitionBy("rama"))
        / counts.select(F.sum("ocupados")).scalar()
    )
    return counts.withColumns(
        {"proporcion": regional_share, "cociente": regional_share / national_share}
    )
