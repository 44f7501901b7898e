"""Reports on housing stock and living conditions. Records are deduplicated by key, so each unit counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    row_number,
    try_divide,
)

from hearthroll.functions.numbers import is_age_in_range, sum_if
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, NO, PERSONS, PRIVATE, YES
from hearthroll.operators.counts import count_distinct_per_parent
from hearthroll.operators.joins import salted_join
from hearthroll.plans.homes import with_dwelling
from hearthroll.sources.census import Census

# Codes for p3a_estado_ocupacion, p3b_estado_ocupacion and indice_hacinamiento.
OCCUPIED, VACANT = 1, 2
SEASONAL = 8
UNCROWDED, CROWDED, CRITICAL = 1, 2, 3
# Maps each dwelling service to (lowest code that indicates deprivation, highest valid code).
DEPRIVATIONS = {
    "p6_fuente_agua": (3, 4),
    "p8_serv_hig": (4, 9),
    "p10_basura": (2, 5),
    "indice_hacinamiento": (2, 3),
}
DEPRIVATION_THRESHOLD = 2
SCHOOL_AGES = (6, 17)
HEATING_CODES = (1, 8)
# The p2_tipo_vivienda code for a makeshift shelter, and the p4a_mat_paredes code for walls made of scrap.
MAKESHIFT, SCRAP_WALLS = 30, 6


def dwelling_vacancy_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Return private dwelling counts (occupied, vacant, seasonal, missing a household) and vacancy rate by commune."""
    census = Census(spark, folder)
    dwellings = census.units(
        DWELLINGS,
        "comuna",
        "tipo_operativo",
        "p3a_estado_ocupacion",
        "p3b_estado_ocupacion",
    )
    inhabited = (
        census.identified(HOUSEHOLDS)
        .select(*DWELLINGS.key)
        .distinct()
        .withColumn("inhabited", lit(True))
    )
    private_dwellings = dwellings.filter(col("tipo_operativo") == PRIVATE).join(
        inhabited, list(DWELLINGS.key), "left"
    )

    is_occupied = col("p3a_estado_ocupacion") == OCCUPIED
    is_vacant = col("p3a_estado_ocupacion") == VACANT
    communes = private_dwellings.groupBy("comuna").agg(
        count("*").alias("viviendas"),
        count_if(is_occupied).alias("ocupadas"),
        count_if(is_vacant).alias("desocupadas"),
        count_if(is_vacant & (col("p3b_estado_ocupacion") == SEASONAL)).alias(
            "de_temporada"
        ),
        count_if(is_occupied & isnull("inhabited")).alias("ocupadas_sin_hogar"),
        try_divide(count_if(is_vacant), count_if(is_occupied | is_vacant)).alias(
            "tasa"
        ),
    )
    with_names = census.codebook.name(communes, "comuna", {"nombre": "comuna"})
    return with_names.select("comuna", "nombre", *communes.columns[1:])


def overcrowding_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Count private households and their members in overcrowded dwellings, by region and tenure."""
    census = Census(spark, folder)
    households = census.units(
        HOUSEHOLDS, "region", "tipo_operativo", "p12_tenencia_viv"
    )
    member_counts = count_distinct_per_parent(
        census.identified(PERSONS), PERSONS, HOUSEHOLDS, "members"
    )
    with_counts = households.filter(col("tipo_operativo") == PRIVATE).join(
        member_counts, list(HOUSEHOLDS.key), "left"
    )
    enriched = with_dwelling(
        census, with_counts.fillna({"members": 0}), ["indice_hacinamiento"], "inner"
    )

    crowding_index = col("vivienda.indice_hacinamiento")
    is_crowded = crowding_index >= CROWDED
    return (
        enriched.filter(crowding_index.between(UNCROWDED, CRITICAL))
        .groupBy("region", "p12_tenencia_viv")
        .agg(
            count("*").alias("hogares"),
            count_if(is_crowded).alias("hacinados"),
            count_if(crowding_index == CRITICAL).alias("criticos"),
            F.sum("members").alias("personas"),
            sum_if(is_crowded, "members").alias("personas_hacinadas"),
            (count_if(is_crowded) / count("*")).alias("tasa"),
        )
    )


def service_deprivation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each commune's share of persons lacking two or more of water, sanitation, waste collection and space.

    ``incidencia`` is that share, ``intensidad`` is the average fraction of the four that those persons lack,
    and ``indice`` is the product of the two (the Alkire-Foster measure).
    """
    census = Census(spark, folder)
    valid_sql = " AND ".join(
        f"{name} BETWEEN 1 AND {max_code}"
        for name, (_, max_code) in DEPRIVATIONS.items()
    )
    score_sql = " + ".join(
        f"int({name} >= {cutoff})" for name, (cutoff, _) in DEPRIVATIONS.items()
    )
    dwellings = (
        census.units(DWELLINGS, *DEPRIVATIONS)
        .filter(valid_sql)
        .selectExpr(*DWELLINGS.key, f"{score_sql} AS lacks")
    )
    households = census.identified(HOUSEHOLDS).select(*HOUSEHOLDS.key).distinct()
    scores = salted_join(
        households,
        dwellings,
        DWELLINGS.key,
        "inner",
        hot=census.hot_keys(HOUSEHOLDS, DWELLINGS),
    )
    persons = salted_join(
        census.units(PERSONS, "comuna"),
        scores,
        HOUSEHOLDS.key,
        "inner",
        hot=census.hot_keys(PERSONS, HOUSEHOLDS),
    )

    is_deprived = col("lacks") >= DEPRIVATION_THRESHOLD
    total_intensity = sum_if(is_deprived, "lacks") / len(DEPRIVATIONS)
    return persons.groupBy("comuna").agg(
        count("*").alias("personas"),
        count_if(is_deprived).alias("carentes"),
        (count_if(is_deprived) / count("*")).alias("incidencia"),
        try_divide(total_intensity, count_if(is_deprived)).alias("intensidad"),
        (total_intensity / count("*")).alias("indice"),
    )


def children_digital_access(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise internet and computer access for school-age children in private households, by region and area."""
    census = Census(spark, folder)
    # Pre-aggregate by household and location so that even a large household adds only a few rows to the join.
    children = census.units(PERSONS, "region", "edad", "area").filter(
        is_age_in_range(*SCHOOL_AGES)
    )
    child_counts = children.groupBy(*HOUSEHOLDS.key, "region", "area").count()
    internet_cols = ("p15d_serv_internet_fija", "p15e_serv_internet_movil")
    households = census.units(
        HOUSEHOLDS, "tipo_operativo", "p15b_serv_compu", *internet_cols
    )
    joined = child_counts.join(
        households.filter(col("tipo_operativo") == PRIVATE), list(HOUSEHOLDS.key)
    )

    fixed, mobile = (col(name) for name in internet_cols)
    is_offline = (fixed == NO) & (mobile == NO)
    online_count = sum_if((fixed == YES) | (mobile == YES), "count")
    offline_count = sum_if(is_offline, "count")
    return joined.groupBy("region", "area").agg(
        F.sum("count").alias("menores"),
        online_count.alias("con_internet"),
        offline_count.alias("sin_internet"),
        (F.sum("count") - online_count - offline_count).alias("sin_dato"),
        sum_if(col("p15b_serv_compu") == NO, "count").alias("sin_equipo"),
        count_if(is_offline).alias("hogares_sin_internet"),
        try_divide(offline_count, online_count + offline_count).alias("tasa"),
    )


def main_heating_fuel_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commune's most common heating fuel, its share of households and its lead over the runner-up."""
    census = Census(spark, folder)
    fuel_col = "p14_comb_calefaccion"
    households = census.units(HOUSEHOLDS, "comuna", fuel_col).filter(
        col(fuel_col).between(*HEATING_CODES)
    )
    commune_window = Window.partitionBy("comuna")
    rank_window = commune_window.orderBy(desc("count"), fuel_col)
    ranked = (
        households.groupBy("comuna", fuel_col)
        .count()
        .withColumns(
            {
                "hogares": F.sum("count").over(commune_window),
                "place": row_number().over(rank_window),
                "ventaja": col("count") - lead("count", default=0).over(rank_window),
            }
        )
    )
    return census.codebook.decode(
        ranked.filter("place = 1").withColumn("codigo", col(fuel_col)), [fuel_col]
    ).select(
        "comuna",
        "hogares",
        "codigo",
        col(fuel_col).alias("combustible"),
        (col("count") / col("hogares")).alias("proporcion"),
        "ventaja",
    )


def housing_deficit_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new dwellings each commune needs for every private household to have its own adequate dwelling.

    ``allegados`` counts households beyond the first in each dwelling, ``irrecuperables`` counts inhabited
    dwellings that must be replaced, and ``hacinados`` counts critically overcrowded households that are the
    sole household in an otherwise adequate dwelling. The components do not overlap, so ``deficit`` is their
    sum; ``tasa`` is the deficit per household.
    """
    census = Census(spark, folder)
    dwellings = census.units(
        DWELLINGS,
        "comuna",
        "tipo_operativo",
        "p2_tipo_vivienda",
        "indice_hacinamiento",
        "p4a_mat_paredes",
    )
    household_counts = count_distinct_per_parent(
        census.identified(HOUSEHOLDS), HOUSEHOLDS, DWELLINGS, "households"
    )
    inhabited = dwellings.filter(col("tipo_operativo") == PRIVATE).join(
        household_counts, list(DWELLINGS.key)
    )

    is_unfit = col("p2_tipo_vivienda").eqNullSafe(MAKESHIFT) | col(
        "p4a_mat_paredes"
    ).eqNullSafe(SCRAP_WALLS)
    is_crowded = (
        ~is_unfit & (col("households") == 1) & (col("indice_hacinamiento") == CRITICAL)
    )
    communes = inhabited.groupBy("comuna").agg(
        F.sum("households").alias("hogares"),
        F.sum(col("households") - 1).alias("allegados"),
        count_if(is_unfit).alias("irrecuperables"),
        count_if(is_crowded).alias("hacinados"),
    )
    deficit = col("allegados") + col("irrecuperables") + col("hacinados")
    return communes.withColumns({"deficit": deficit, "tasa": deficit / col("hogares")})
