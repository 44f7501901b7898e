"""Household composition reports. Members are aggregated without self-joins or collecting them into lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    percentile,
    try_divide,
    when,
)

from hearthroll.functions.numbers import age_group, is_age_in_range, sum_if
from hearthroll.layout import (
    ADULT_AGE,
    FEMALE,
    FOREIGN_BORN,
    HEAD,
    HOUSEHOLDS,
    MALE,
    NATIVE,
    OLD_AGE,
    PARTNERS,
    PERSONS,
)
from hearthroll.sources.census import Census

# The depend_econ_deficit_hab code for a dependant, and the maximum valid value of p46a_tot_hijs_nac.
DEPENDENT = 2
MAX_CHILDREN = 20


def household_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's size, age composition, dependants and head (lowest person ID if there are several)."""
    persons = Census(spark, folder).units(
        PERSONS, "parentesco", "sexo", "edad", "depend_econ_deficit_hab"
    )
    head_id = when(col("parentesco") == HEAD, col("id_persona"))
    households = persons.groupBy(*HOUSEHOLDS.key).agg(
        count("*").alias("miembros"),
        count_if(is_age_in_range(0, ADULT_AGE - 1)).alias("menores"),
        count_if(is_age_in_range(OLD_AGE)).alias("mayores"),
        count_if(col("depend_econ_deficit_hab") == DEPENDENT).alias("dependientes"),
        avg(when(is_age_in_range(), col("edad"))).alias("edad_media"),
        F.min(head_id).alias("id_jefatura"),
        min_by("sexo", head_id).alias("sexo_jefatura"),
        min_by("edad", head_id).alias("edad_jefatura"),
    )
    return households.withColumn("solo_mayores", col("mayores") == col("miembros"))


def couple_age_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute couples' age gaps and mixed-origin counts by region, relationship type and same-sex flag.

    A household has a couple if it has exactly one head and exactly one spouse or partner.
    """
    persons = Census(spark, folder).units(
        PERSONS, "region", "parentesco", "sexo", "edad", "p25_lug_nacimiento_rec"
    )
    is_head = col("parentesco") == HEAD
    birthplace = col("p25_lug_nacimiento_rec")
    # A couple's group has exactly two rows, so min, max and count are enough to derive its attributes.
    couples = (
        persons.filter(col("parentesco").isin(HEAD, *PARTNERS))
        .groupBy(*HOUSEHOLDS.key)
        .agg(
            count("*").alias("members"),
            count_if(is_head).alias("heads"),
            count_if(is_age_in_range(ADULT_AGE) & col("sexo").isin(MALE, FEMALE)).alias(
                "known"
            ),
            F.max(when(is_head, col("region"))).alias("region"),
            F.max(when(~is_head, col("parentesco"))).alias("vinculo"),
            (F.min("sexo") == F.max("sexo")).alias("mismo_sexo"),
            (F.max("edad").cast("bigint") - F.min("edad")).alias("gap"),
            ((F.min(birthplace) == NATIVE) & (F.max(birthplace) == FOREIGN_BORN)).alias(
                "mixed"
            ),
        )
    )
    group_cols = ("region", "vinculo", "mismo_sexo")
    gap_counts = (
        couples.filter("members = 2 AND heads = 1 AND known = 2")
        .groupBy(*group_cols, "gap", "mixed")
        .count()
    )
    return gap_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("parejas"),
        (F.sum(col("gap") * col("count")) / F.sum("count")).alias("brecha_media"),
        percentile("gap", 0.5, col("count")).alias("brecha_mediana"),
        sum_if(col("mixed"), "count").alias("mixtas"),
    )


def fertility_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean children ever born per woman and parity progression, by region and five-year age group.

    ``a_primero``, ``a_segundo`` and ``a_tercero`` are the parity progression ratios: the share of women with
    at least zero, one and two children, respectively, who had another. Women without a valid answer are excluded.
    """
    births = col("p46a_tot_hijs_nac")
    persons = Census(spark, folder).identified(PERSONS)
    women = persons.filter(
        (col("sexo") == FEMALE)
        & is_age_in_range(ADULT_AGE)
        & births.between(0, MAX_CHILDREN)
    )
    return women.groupBy("region", age_group(5).alias("tramo")).agg(
        count("*").alias("mujeres"),
        F.sum(births).alias("hijos"),
        avg(births).alias("media"),
        *(
            try_divide(count_if(births > parity), count_if(births >= parity)).alias(
                name
            )
            for parity, name in enumerate(("a_primero", "a_segundo", "a_tercero"))
        ),
    )
