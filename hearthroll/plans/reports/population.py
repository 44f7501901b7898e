"""Reports on population size and composition by territory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    percentile,
    row_number,
    sequence,
    try_divide,
    when,
)

from hearthroll.functions.numbers import (
    age_group,
    is_age_in_range,
    broad_age_group,
    sum_if,
)
from hearthroll.layout import (
    ADULT_AGE,
    FEMALE,
    HOUSEHOLDS,
    MALE,
    NO_ANSWER,
    OLD_AGE,
    PERSONS,
    SUPPRESSED,
    TERRITORY,
    UNKNOWN_NUMBER,
)
from hearthroll.operators.groups import union_all
from hearthroll.sources.census import Census

# Codes for p31_religion and p37_alfabet.
CREEDS, NO_CREED = (1, 2, 5, 10, 999), 12
LITERATE, ILLITERATE = 1, 2


def _population_count_exprs() -> list[Column]:
    return [
        count("*").alias("personas"),
        count_if(col("sexo") == MALE).alias("hombres"),
        count_if(col("sexo") == FEMALE).alias("mujeres"),
    ]


def territory_population_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up person and distinct household counts by commune, province, region and country.

    Each row includes its share of the parent territory's population. ``nivel`` ranges from 0 (country)
    to 3 (commune). Territories are grouped by name within their parent.
    """
    census = Census(spark, folder)
    member_counts = (
        census.identified(PERSONS)
        .groupBy(*HOUSEHOLDS.key, *TERRITORY)
        .agg(*_population_count_exprs())
    )
    for level in TERRITORY:
        member_counts = census.codebook.name(member_counts, level, {level: level})

    # A household has one row per member location. With rows sorted by territory name, each row counts the
    # household at the first level that differs from the previous row and at every level below it. This gives
    # distinct household counts at all four levels without replicating every row four times.
    household_window = Window.partitionBy(*HOUSEHOLDS.key).orderBy(*TERRITORY)
    first_changed_level = when(row_number().over(household_window) == 1, 0)
    for depth, level in enumerate(TERRITORY, start=1):
        first_changed_level = first_changed_level.when(
            lag(level).over(household_window) != col(level), depth
        )
    count_cols = ("personas", "hombres", "mujeres")
    territories = (
        member_counts.withColumn("opens_from", first_changed_level)
        .groupBy(*TERRITORY, "opens_from")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("*").alias("entries"),
        )
    )

    exploded = territories.withColumn(
        "nivel", explode(sequence(lit(0), lit(len(TERRITORY))))
    ).withColumns(
        {
            level: when(col("nivel") >= depth, col(level))
            for depth, level in enumerate(TERRITORY, start=1)
        }
    )
    totals = exploded.groupBy("nivel", *TERRITORY).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        sum_if(col("opens_from") <= col("nivel"), "entries").alias("hogares"),
    )
    parent_keys = [
        when(col("nivel") > depth, col(level))
        for depth, level in enumerate(TERRITORY, start=1)
    ]
    share = col("personas") / F.sum("personas").over(
        Window.partitionBy("nivel", *parent_keys)
    )
    return totals.withColumn("proporcion", when(col("nivel") > 0, share))


def age_sex_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Count men and women by region and five-year age group, with the sex ratio and cumulative share.

    Persons without a valid age are assigned to group -1, whose shares are null.
    """
    persons = Census(spark, folder).identified(PERSONS)
    age_groups = persons.groupBy("region", age_group(5).alias("tramo")).agg(
        *_population_count_exprs()
    )
    known_age_count = when(col("tramo") != UNKNOWN_NUMBER, col("personas"))
    region_window = Window.partitionBy("region")
    total = F.sum(known_age_count).over(region_window)
    return age_groups.withColumns(
        {
            "razon": try_divide(100 * col("hombres"), "mujeres"),
            "proporcion": known_age_count / total,
            "acumulada": F.sum(known_age_count).over(region_window.orderBy("tramo"))
            / total,
        }
    )


def commune_age_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each commune's mean and exact median age, dependency ratio and ageing index."""
    census = Census(spark, folder)
    ages = (
        census.identified(PERSONS)
        .groupBy("comuna", when(is_age_in_range(), col("edad")).alias("edad"))
        .count()
    )
    young = sum_if(is_age_in_range(0, ADULT_AGE - 1), "count")
    old = sum_if(is_age_in_range(OLD_AGE), "count")
    communes = ages.groupBy("comuna").agg(
        F.sum("count").alias("personas"),
        sum_if(isnull("edad"), "count").alias("sin_edad"),
        try_divide(
            F.sum(col("edad") * col("count")), sum_if(is_age_in_range(), "count")
        ).alias("media"),
        percentile("edad", 0.5, col("count")).alias("mediana"),
        try_divide(
            100 * (young + old),
            sum_if(is_age_in_range(ADULT_AGE, OLD_AGE - 1), "count"),
        ).alias("dependencia"),
        try_divide(100 * old, young).alias("envejecimiento"),
    )
    with_names = census.codebook.name(communes, "comuna", {"nombre": "comuna"})
    return with_names.select("comuna", "nombre", *communes.columns[1:])


def religion_by_region_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate persons aged 15 or over by region name and religion, with a national total row."""
    census = Census(spark, folder)
    counts = (
        census.identified(PERSONS)
        .filter(is_age_in_range(ADULT_AGE))
        .groupBy("region", "p31_religion")
        .count()
    )
    code_by_column = {f"credo_{code}": code for code in CREEDS}
    code_by_column.update(
        ninguna=NO_CREED, sin_respuesta=NO_ANSWER, suprimido=SUPPRESSED
    )

    def count_answers(*codes: int) -> Column:
        return sum_if(col("p31_religion").isin(*codes), "count")

    total = coalesce(F.sum("count"), lit(0))
    agg_exprs = [
        *(count_answers(code).alias(name) for name, code in code_by_column.items()),
        (total - count_answers(*code_by_column.values())).alias("otro"),
        total.alias("total"),
        try_divide(count_answers(NO_CREED), count_answers(NO_CREED, *CREEDS)).alias(
            "proporcion_sin_credo"
        ),
    ]
    # Unlike a rollup, a union with the global aggregate returns the national total row even for empty input.
    with_names = census.codebook.name(counts, "region", {"region": "region"})
    crosstab = union_all(
        [with_names.groupBy("region").agg(*agg_exprs), with_names.agg(*agg_exprs)]
    )
    return crosstab.select(isnull("region").alias("es_total"), "*")


def literacy_standardised_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute adult illiteracy rates by commune, both crude and standardised to the national age distribution.

    The standardised rate makes communes with different age distributions comparable.
    """
    persons = Census(spark, folder).identified(PERSONS)
    adults = persons.filter(
        is_age_in_range(ADULT_AGE) & col("p37_alfabet").isin(LITERATE, ILLITERATE)
    )
    age_groups = adults.groupBy("comuna", broad_age_group().alias("tramo")).agg(
        count("*").alias("adults"),
        count_if(col("p37_alfabet") == ILLITERATE).alias("illiterate"),
    )
    weighted = age_groups.withColumn(
        "weight", F.sum("adults").over(Window.partitionBy("tramo"))
    )
    return weighted.groupBy("comuna").agg(
        F.sum("adults").alias("personas"),
        F.sum("illiterate").alias("analfabetas"),
        count("*").cast("int").alias("tramos"),
        (F.sum("illiterate") / F.sum("adults")).alias("tasa_bruta"),
        (
            F.sum(col("illiterate") / col("adults") * col("weight")) / F.sum("weight")
        ).alias("tasa_estandar"),
    )
