"""Aggregates for the distribution dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    grouping_id,
    inline,
    isnotnull,
    least,
    size,
    sqrt,
    when,
)

from hearthroll.functions.constants import constant
from hearthroll.functions.numbers import sentinel_to_unknown
from hearthroll.layout import HOUSEHOLDS, PERSONS
from hearthroll.operators.codebook import description_lookup
from hearthroll.operators.counts import value_counts
from hearthroll.plans.homes import with_household
from hearthroll.plans.load.person_rows import CLUSTER_COLUMNS
from hearthroll.sources.census import Census

HOUSEHOLD_FIELDS = ("p12_tenencia_viv", "tipologia_hogar")
DWELLING_FIELDS = ("p2_tipo_vivienda", "p6_fuente_agua", "indice_hacinamiento")
_FIELD_PAIRS_TYPE = "array<struct<pair:int,campo_a:string,campo_b:string>>"


def _with_shares(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the counts by decoded value and add each value's share of its field total, grouped by ``keys``."""
    totals = counts.groupBy(*keys, "campo", "valor").agg(
        F.sum("filas").alias("personas")
    )
    return totals.withColumn(
        "proporcion",
        col("personas") / F.sum("personas").over(Window.partitionBy(*keys, "campo")),
    )


def person_field_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of persons for each decoded value of each coded person field."""
    census = Census(spark, folder)
    counts = value_counts(census.identified(PERSONS), PERSONS.coded(PERSONS.columns))
    return _with_shares(census.codebook.decode_counts(counts))


def nested_field_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of persons in each region by household and dwelling attribute.

    The value is null for persons with no matching household or dwelling.
    """
    census = Census(spark, folder)
    persons = census.identified(PERSONS).select(*HOUSEHOLDS.key, "region")
    enriched = with_household(census, persons, HOUSEHOLD_FIELDS, DWELLING_FIELDS)
    counts = enriched.groupBy("region", "hogar", "vivienda").agg(
        count("*").alias("filas")
    )

    struct_by_field = {
        **dict.fromkeys(HOUSEHOLD_FIELDS, "hogar"),
        **dict.fromkeys(DWELLING_FIELDS, "vivienda"),
    }
    decoded = census.codebook.codes.look_up(
        census.codebook.name(counts, "region", {"region": "region"}),
        {
            name: description_lookup(f"{struct_col}.{name}")
            for name, struct_col in struct_by_field.items()
        },
    ).withColumns(
        {
            name: when(isnotnull(struct_col), col(name))
            for name, struct_col in struct_by_field.items()
        }
    )
    return _with_shares(
        decoded.unpivot(["region", "filas"], list(struct_by_field), "campo", "valor"),
        "region",
    )


def sex_age_marital_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of person counts over the three clustering columns, for dashboard filters.

    ``agregado`` is the grouping ID, with one bit per aggregated column. It distinguishes subtotals from actual nulls.
    """
    census = Census(spark, folder)
    counts = census.identified(PERSONS).groupBy(*CLUSTER_COLUMNS).count()
    decoded = census.codebook.decode(counts, PERSONS.coded(CLUSTER_COLUMNS))
    cube = decoded.withColumn("edad", sentinel_to_unknown(col("edad"))).cube(
        *CLUSTER_COLUMNS
    )
    totals = cube.agg(
        grouping_id().cast("int").alias("agregado"), F.sum("count").alias("personas")
    )
    return totals.select("agregado", *CLUSTER_COLUMNS, "personas")


def field_association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson's chi-squared and Cramer's V per pair of coded person questions, over respondents to both."""
    fields = PERSONS.coded(PERSONS.questions)
    pairs = list(combinations(fields, 2))
    # Pre-aggregate persons with identical answers before expanding to one row per field pair.
    answer_counts = Census(spark, folder).identified(PERSONS).groupBy(*fields).count()
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    cells = (
        answer_counts.selectExpr(
            "count", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .filter("a > 0 AND b > 0")
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("observed"))
        .repartition("pair")
    )

    def marginal_total(*cols: str) -> Column:
        return (
            F.sum("observed")
            .over(Window.partitionBy("pair", *cols))
            .cast("decimal(18,0)")
        )

    cells = cells.withColumns(
        {"n": marginal_total(), "product": marginal_total("a") * marginal_total("b")}
    )
    expected = col("product").cast("double") / col("n")
    # Empty cells contribute their expected counts, which sum to n minus the expected counts of the non-empty cells.
    empty_cell_chi2 = (F.max("n") * F.max("n") - F.sum("product")).cast(
        "double"
    ) / F.max("n")
    pair_stats = cells.groupBy("pair").agg(
        F.sum("observed").alias("n"),
        size(collect_set("a")).alias("niveles_a"),
        size(collect_set("b")).alias("niveles_b"),
        (
            F.sum(F.pow(col("observed") - expected, 2) / expected) + empty_cell_chi2
        ).alias("chi2"),
    )

    pair_rows = [
        {"pair": index, "campo_a": a, "campo_b": b}
        for index, (a, b) in enumerate(pairs)
    ]
    all_pairs = spark.range(1).select(inline(constant(pair_rows, _FIELD_PAIRS_TYPE)))
    matrix = all_pairs.join(pair_stats, "pair", "left").fillna(
        0, ["n", "niveles_a", "niveles_b"]
    )
    min_dof = least("niveles_a", "niveles_b") - 1
    return matrix.withColumns(
        {
            "chi2": when(min_dof > 0, col("chi2")),
            "v": when(min_dof > 0, sqrt(col("chi2") / (col("n") * min_dof))),
        }
    ).drop("pair")
