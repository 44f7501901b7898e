"""Reports on birthplace, migration and commuting.

Persons are first aggregated by commune pair, so downstream row counts are bounded by the size of the
territory dictionary or its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from hearthroll.functions.numbers import sum_if
from hearthroll.layout import EMPLOYED, FOREIGN_BORN, NATIVE, NO_NAME, PERSONS
from hearthroll.operators.iteration import connected_components, redistribute
from hearthroll.operators.lookup import Lookup
from hearthroll.session import materialize
from hearthroll.sources.census import Census

# The range of place codes that identify individual foreign countries.
COUNTRY_CODES = (1, 996)
# Two communes share a labour market if at least this percentage of one's workers commutes to the other.
STRONG_COMMUTING_PERCENT = 15


def _count_flows(
    census: Census, persons: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Count persons by ``origen`` and ``destino``, and flag whether each is a commune in the codebook."""
    flows = persons.groupBy(
        col(origin_col).alias("origen"), col(destination_col).alias("destino")
    ).agg(count("*").alias("flujo"))
    return census.codebook.listed(
        flows, "comuna", {"from_commune": "origen", "to_commune": "destino"}
    )


def _filter_commune_flows(flows: DataFrame) -> DataFrame:
    return flows.filter("from_commune AND to_commune").select(
        "origen", "destino", "flujo"
    )


def _count_commutes(census: Census) -> DataFrame:
    workers = census.identified(PERSONS).filter(col("sit_fuerza_trabajo") == EMPLOYED)
    return _filter_commune_flows(
        _count_flows(census, workers, "comuna", "p44_lug_trab_esp")
    )


def _explode_flow_endpoints(flows: DataFrame) -> DataFrame:
    """Emit two rows per flow, with ``comuna`` set to the origin (``lives`` true) and the destination (false)."""
    return flows.selectExpr(
        "*", "stack(2, origen, true, destino, false) AS (comuna, lives)"
    )


def foreign_origin_ranking(
    spark: SparkSession, folder: str, *, top: int = 5
) -> DataFrame:
    """Return the ``top`` countries of birth in each region, with their share of its foreign-born population."""
    census = Census(spark, folder)
    country = col("p25_lug_nacimiento_esp")
    is_foreign_born = (col("p25_lug_nacimiento_rec") == FOREIGN_BORN) & country.between(
        *COUNTRY_CODES
    )
    counts = (
        census.identified(PERSONS)
        .filter(is_foreign_born)
        .groupBy("region", country.alias("pais"))
        .agg(count("*").alias("personas"))
    )
    region_window = Window.partitionBy("region")
    ranked = counts.withColumns(
        {
            "puesto": row_number().over(
                region_window.orderBy(desc("personas"), "pais")
            ),
            "proporcion": col("personas") / F.sum("personas").over(region_window),
        }
    ).filter(col("puesto") <= top)
    with_names = census.places.look_up(
        ranked, {"nombre": Lookup("lugar", "pais", lit(NO_NAME))}
    )
    return with_names.select(
        "region", "puesto", "pais", "nombre", "personas", "proporcion"
    )


def residential_segregation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dissimilarity and isolation indices for the foreign-born population across each region's communes."""
    birthplace = col("p25_lug_nacimiento_rec")
    persons = (
        Census(spark, folder).identified(PERSONS).dropna(subset=["region", "comuna"])
    )
    communes = (
        persons.filter(birthplace.isin(NATIVE, FOREIGN_BORN))
        .groupBy("region", "comuna")
        .agg(
            count_if(birthplace == NATIVE).alias("native"),
            count_if(birthplace == FOREIGN_BORN).alias("foreign"),
        )
    )
    region_window = Window.partitionBy("region")
    shares = communes.withColumns(
        {
            f"{group}_share": try_divide(group, F.sum(group).over(region_window))
            for group in ("native", "foreign")
        }
    )
    return shares.groupBy("region").agg(
        count("*").alias("comunas"),
        F.sum("native").alias("nativos"),
        F.sum("foreign").alias("extranjeros"),
        (F.sum(F.abs(col("foreign_share") - col("native_share"))) / 2).alias(
            "disimilitud"
        ),
        F.sum(
            col("foreign_share") * col("foreign") / (col("foreign") + col("native"))
        ).alias("aislamiento"),
    )


def migration_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-year migration flows between communes, with counterflow, net flow and share of origin outflow."""
    census = Census(spark, folder)
    migrants = census.identified(PERSONS).filter(
        col("p24_lug_resid5_esp") != col("comuna")
    )
    flows = _filter_commune_flows(
        _count_flows(census, migrants, "p24_lug_resid5_esp", "comuna")
    )
    pair_window = Window.partitionBy(
        least("origen", "destino"), greatest("origen", "destino")
    )
    matrix = flows.withColumns(
        {
            "contraflujo": F.sum("flujo").over(pair_window) - col("flujo"),
            "proporcion": col("flujo")
            / F.sum("flujo").over(Window.partitionBy("origen")),
        }
    )
    with_names = census.codebook.name(
        matrix, "comuna", {"nombre_origen": "origen", "nombre_destino": "destino"}
    )
    return with_names.withColumn("neto", col("flujo") - col("contraflujo")).select(
        "origen",
        "destino",
        "nombre_origen",
        "nombre_destino",
        "flujo",
        "contraflujo",
        "neto",
        "proporcion",
    )


def migration_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each commune's population five and fifty years ahead at the migration rates of the last five years.

    Communes with no residents five years ago have no outflow. Births, deaths and emigration are not modelled.
    """
    census = Census(spark, folder)
    flows = materialize(
        _count_flows(
            census, census.identified(PERSONS), "p24_lug_resid5_esp", "comuna"
        ).filter("to_commune")
    )
    communes = (
        _explode_flow_endpoints(flows)
        .filter("from_commune OR NOT lives")
        .groupBy(col("comuna").alias("node"))
        .agg(
            sum_if(~col("lives"), "flujo").alias("amount"),
            bool_or("lives").alias("has_rates"),
        )
    )
    share = col("flujo") / F.sum("flujo").over(Window.partitionBy("origen"))
    observed_rates = (
        _filter_commune_flows(flows)
        .select("origen", "destino", share)
        .toDF("source", "target", "share")
    )
    self_loops = communes.filter("NOT has_rates").selectExpr(
        "node AS source", "node AS target", "1D AS share"
    )
    transition_rates = observed_rates.unionByName(self_loops)
    projected = redistribute(
        communes.drop("has_rates"),
        transition_rates,
        {"en_5_anios": 1, "en_50_anios": 10},
    )
    return projected.withColumnsRenamed({"node": "comuna", "amount": "actual"})


def commuting_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commune's resident workers, commuter outflow and inflow, jobs and top outbound destination."""
    is_origin = col("lives")
    is_cross_commune = col("origen") != col("destino")
    residents = sum_if(is_origin, "flujo")
    outflow = sum_if(is_origin & is_cross_commune, "flujo")
    destination_sort_key = when(
        is_origin & is_cross_commune, struct(-col("flujo"), "destino")
    )
    return (
        _explode_flow_endpoints(_count_commutes(Census(spark, folder)))
        .groupBy("comuna")
        .agg(
            residents.alias("residentes"),
            outflow.alias("salen"),
            sum_if(~is_origin & is_cross_commune, "flujo").alias("entran"),
            sum_if(~is_origin, "flujo").alias("empleos"),
            try_divide(residents - outflow, residents).alias("autocontencion"),
            F.min(destination_sort_key)["destino"].alias("destino_principal"),
        )
    )


def commuting_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group communes into labour market areas, the connected components of the graph of strong commuting flows.

    Each commune's row has its ``zona`` (the lowest commune code in the zone) and the zone's commune count,
    worker count and share of resident workers who also work in the zone.
    """
    flows = materialize(_count_commutes(Census(spark, folder)))
    is_strong = 100 * col("flujo") >= STRONG_COMMUTING_PERCENT * F.sum("flujo").over(
        Window.partitionBy("origen")
    )
    # Add a self-loop for every destination so that a commune with no other edges forms its own zone.
    edges = flows.withColumn("strong", is_strong).selectExpr(
        "stack(2, origen, IF(strong, destino, origen), destino, destino) AS (a, b)"
    )
    zones = connected_components(edges.distinct()).selectExpr(
        "int(node) AS comuna", "int(component) AS zona"
    )

    zone_flows = flows.join(zones.toDF("origen", "zona"), "origen").join(
        zones.toDF("destino", "work_zone"), "destino"
    )
    worker_stats = zone_flows.groupBy("zona").agg(
        F.sum("flujo").alias("trabajadores"),
        (sum_if(col("work_zone") == col("zona"), "flujo") / F.sum("flujo")).alias(
            "autocontencion"
        ),
    )
    with_counts = zones.withColumn(
        "n_comunas", count("*").over(Window.partitionBy("zona")).cast("int")
    )
    joined = with_counts.join(worker_stats, "zona", "left").fillna({"trabajadores": 0})
    return joined.select(
        "comuna", "zona", "n_comunas", "trabajadores", "autocontencion"
    )
