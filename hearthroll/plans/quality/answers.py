"""Response quality checks: completeness, skip patterns and plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hearthroll.functions.keys import names_where
from hearthroll.functions.numbers import is_age_in_range
from hearthroll.layout import (
    ADULT_AGE,
    CHILD,
    FEMALE,
    HEAD,
    HOUSEHOLDS,
    LEVELS,
    MALE,
    NO_ANSWER,
    PARTNERS,
    PERSONS,
    PRIVATE,
    SUPPRESSED,
    TOP_AGE,
    Level,
)
from hearthroll.operators.groups import union_all
from hearthroll.sources.census import Census

# The universe (eligible respondents) of each conditional question, as a SQL predicate.
UNIVERSES = {
    "p23_est_civil": f"edad >= {ADULT_AGE}",
    "p31_religion": f"edad >= {ADULT_AGE}",
    "sit_fuerza_trabajo": f"edad >= {ADULT_AGE}",
    "p37_alfabet": "edad >= 5",
    "p46a_tot_hijs_nac": f"sexo = {FEMALE} AND edad >= {ADULT_AGE}",
}
# Minimum plausible age difference between a parent and their child, in years.
MIN_GENERATION_GAP = 12
# Age range for Whipple's index, in which every terminal digit occurs equally often.
HEAPING_AGES = (23, 62)
MIN_RANKED_PERSONS = 50


def item_nonresponse_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return not-applicable, unanswered and suppressed counts and the nonresponse rate per table, commune and question."""
    census = Census(spark, folder)
    counts = union_all(
        [_count_nonresponse(census.rows(level), level) for level in LEVELS]
    )
    return counts.withColumn(
        "tasa", try_divide("sin_respuesta", col("filas") - col("no_aplica"))
    )


def _count_nonresponse(df: DataFrame, level: Level) -> DataFrame:
    question_aggs = [
        expr(
            f"struct('{name}' AS campo, count(*) AS filas, count_if({name} IS NULL) AS no_aplica, "
            f"count_if({name} = {NO_ANSWER}) AS sin_respuesta, count_if({name} = {SUPPRESSED}) AS suprimidos)"
        )
        for name in level.questions
    ]
    commune_counts = df.groupBy("comuna").agg(array(*question_aggs).alias("questions"))
    return commune_counts.select(
        lit(level.table).alias("tabla"), "comuna", inline("questions")
    )


def skip_pattern_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-universe responses and missing in-universe responses per region and conditional question."""
    persons = (
        Census(spark, folder)
        .rows(PERSONS)
        .filter(is_age_in_range() & col("sexo").isin(MALE, FEMALE))
    )
    question_aggs = [
        expr(
            f"struct('{name}' AS campo, count_if({in_universe}) AS dentro, count_if(NOT ({in_universe})) AS fuera, "
            f"count_if({in_universe} AND {name} IS NULL) AS faltan, count_if(NOT ({in_universe}) AND {name} IS NOT NULL) AS sobran)"
        )
        for name, in_universe in UNIVERSES.items()
    ]
    return (
        persons.groupBy("region")
        .agg(array(*question_aggs).alias("questions"))
        .select("region", inline("questions"))
    )


def household_edit_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return private households with inconsistent composition, one row per violated rule.

    The rules are no_head, several_heads, several_spouses, young_head and old_child. They are evaluated on
    per-household counts and min/max ages, which avoids a self-join of members.
    """
    persons = Census(spark, folder).units(
        PERSONS, "tipo_operativo", "parentesco", "edad"
    )
    relationship = col("parentesco")
    age = when(is_age_in_range(), col("edad"))
    households = (
        persons.filter(col("tipo_operativo") == PRIVATE)
        .groupBy(*HOUSEHOLDS.key)
        .agg(
            count("*").alias("n_miembros"),
            count_if(relationship == HEAD).alias("heads"),
            count_if(relationship.isin(*PARTNERS)).alias("partners"),
            F.min(when(relationship == HEAD, age)).alias("head_age"),
            F.max(when(relationship == CHILD, age)).alias("child_age"),
        )
    )
    head_count = col("heads")
    head_age = col("head_age")
    violations = names_where(
        {
            "no_head": head_count == 0,
            "several_heads": head_count > 1,
            "several_spouses": col("partners") > 1,
            "young_head": head_age < ADULT_AGE,
            # Skip heads with a top-coded age, since their true age has no upper bound.
            "old_child": (head_count == 1)
            & (head_age < TOP_AGE)
            & (col("child_age") > head_age - MIN_GENERATION_GAP),
        }
    )
    return households.select(
        *HOUSEHOLDS.key, explode(violations).alias("regla"), "n_miembros"
    )


def age_heaping_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Whipple's index per commune, from 100 (no heaping on multiples of five) to 500, and rank the communes."""
    persons = (
        Census(spark, folder).identified(PERSONS).filter(is_age_in_range(*HEAPING_AGES))
    )
    commune_counts = persons.groupBy("comuna").agg(
        count("*").alias("personas"), count_if(col("edad") % 5 == 0).alias("redondas")
    )
    is_rankable = isnotnull("comuna") & (col("personas") >= MIN_RANKED_PERSONS)
    # Use decimals: double precision could produce false ties between large communes with close shares.
    share = col("redondas").cast("decimal(38,25)") / col("personas").cast(
        "decimal(13,0)"
    )
    rank = F.rank().over(Window.partitionBy(is_rankable).orderBy(share.desc()))
    return commune_counts.withColumns(
        {
            "indice": 500 * col("redondas") / col("personas"),
            "puesto": when(is_rankable, rank),
        }
    )
