"""Small-cell suppression for count tables. Suppressed cells show -66, and their true counts are never written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    nullif,
    row_number,
    size,
    struct,
    when,
)

from hearthroll.functions.numbers import age_group, floor_div
from hearthroll.layout import (
    PERSONS,
    SMALL_COUNT_THRESHOLD,
    SUPPRESSED,
    TERRITORY,
    TOP_AGE,
    UNKNOWN_NUMBER,
)
from hearthroll.session import materialize, output_folder
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import Census

AGE_GROUP_YEARS = 10
# Sentinel code for the row-total column. It must not collide with a category code.
TOTAL = -9


def _mask_suppressed_counts(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "personas", when(col("suprimida"), SUPPRESSED).otherwise(col("personas"))
    )


def small_cell_suppression(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish person counts by commune, sex, age group and nationality, suppressing counts below five.

    Totals are omitted because they could be used to recover suppressed cells.
    """
    persons = Census(spark, folder).identified(PERSONS)
    cells = persons.groupBy(
        "comuna", "sexo", age_group(AGE_GROUP_YEARS).alias("tramo"), "p27_nacionalidad"
    ).agg(count("*").alias("personas"))
    published = _mask_suppressed_counts(
        cells.withColumn("suprimida", col("personas") < SMALL_COUNT_THRESHOLD)
    )
    return write_parquet(published, f"{output_folder(spark, output)}/tabla_comunal")


def complementary_cell_suppression(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish person counts by territory and age group with all subtotals, keeping suppressed cells unrecoverable.

    ``nivel`` ranges from 0 (country) to 3 (commune), and ``tramo`` is null for the all-ages total. Territory
    is derived from the commune code, or set to -1 if that is not in the codebook. Primary and complementary
    suppressions are indistinguishable in the output.
    """
    census = Census(spark, folder)
    counts = (
        census.identified(PERSONS)
        .groupBy("comuna", age_group(AGE_GROUP_YEARS).alias("category"))
        .count()
    )
    commune = col("comuna")
    territory_path = when(
        col("listed"), array(floor_div(commune, 1000), floor_div(commune, 100), commune)
    )
    leaf_cells = (
        census.codebook.listed(counts, "comuna", {"listed": "comuna"})
        .groupBy(
            coalesce(territory_path, lit([UNKNOWN_NUMBER] * len(TERRITORY)))
            .cast("array<int>")
            .alias("path"),
            "category",
        )
        .agg(F.sum("count").alias("personas"))
    )

    age_groups = [UNKNOWN_NUMBER, *range(0, TOP_AGE + 1, AGE_GROUP_YEARS)]
    table = build_suppressed_table(materialize(leaf_cells), age_groups).select(
        size("place").alias("nivel"),
        *(get("place", depth).alias(level) for depth, level in enumerate(TERRITORY)),
        nullif("column", lit(TOTAL)).alias("tramo"),
        "personas",
        "suprimida",
    )
    for level in TERRITORY:
        table = census.codebook.name(table, level, {f"_{level}": level})
    territory_name = get(
        array(lit("Total"), *(f"_{level}" for level in TERRITORY)), col("nivel")
    )
    published = table.select(
        "nivel",
        *TERRITORY,
        territory_name.alias("nombre"),
        "tramo",
        "personas",
        "suprimida",
    )
    return write_parquet(published, f"{output_folder(spark, output)}/tabla_territorial")


def build_suppressed_table(
    leaf_cells: DataFrame,
    categories: Sequence[int],
    threshold: int = SMALL_COUNT_THRESHOLD,
) -> DataFrame:
    """Build the full territory-by-category table, with subtotals, so that no suppressed cell can be recovered.

    ``leaf_cells`` holds the non-empty cells at the lowest level: ``path`` (territory codes from the top level down,
    the same length in every row), ``category`` and ``personas``. The result has one row per ``place`` (a path
    prefix) and ``column`` (a category or ``TOTAL``).

    Each small cell is assigned a *swap*: a move of one or two persons that changes the cell without making any
    count negative. Every cell affected by the swap is suppressed. The swapped table is then consistent with all
    published values and indistinguishable from the true one. This is the hypercube method. Unlike suppressing
    a second cell in each row and column, it leaves no solvable system of equations.
    """
    cells = (
        leaf_cells.selectExpr("*", "explode(sequence(0, size(path))) AS depth")
        .selectExpr("*", f"explode(array(category, {TOTAL})) AS column")
        .groupBy(expr("slice(path, 1, depth) AS place"), "column")
        .agg(
            F.sum("personas").alias("personas"),
            F.min(struct("path", "category")).alias("inside"),
        )
    )
    swaps = _find_swap_partners(cells, threshold, categories)
    suppressed_cells = (
        swaps.selectExpr("*", "explode(array(inside.path, partner.path)) AS path")
        .selectExpr("*", "explode(sequence(partner.shared + 1, size(path))) AS depth")
        .selectExpr(
            "slice(path, 1, depth) AS place",
            "explode(array(inside.category, partner.column)) AS column",
        )
        .distinct()
    )
    grid = cells.filter(col("column") == TOTAL).select(
        "place", explode(lit([*categories, TOTAL])).alias("column")
    )
    table = grid.join(cells.drop("inside"), ["place", "column"], "left").join(
        suppressed_cells.withColumn("suprimida", lit(True)), ["place", "column"], "left"
    )
    return _mask_suppressed_counts(table.fillna({"personas": 0, "suprimida": False}))


def _find_swap_partners(
    cells: DataFrame, threshold: int, categories: Sequence[int]
) -> DataFrame:
    """For each small cell, return a non-empty leaf cell ``inside`` it and a swap ``partner`` outside it.

    If the partner's column is a category, one person from each cell exchanges categories with the other.
    If it is ``TOTAL``, the person moves to the partner's territory. Either way, only territories below the
    paths' common prefix (of length ``shared``) change. The nearest partner in the hierarchy is chosen, with
    ties going to the smallest cell, which is often already suppressed.
    """
    # Per ancestor and column, find each branch's smallest leaf cell and keep the two smallest, so that
    # one candidate is always in a different branch from the small cell.
    leaf_cells = cells.filter("size(place) = size(inside.path)").selectExpr(
        "*", "posexplode(place) AS (shared, branch)"
    )
    branch_minima = leaf_cells.groupBy(
        expr("slice(place, 1, shared) AS ancestor"), "shared", "column", "branch"
    ).agg(F.min(struct("personas", "place")).alias("best"))
    rank = row_number().over(Window.partitionBy("ancestor", "column").orderBy("best"))
    candidates = (
        branch_minima.withColumn("rank", rank)
        .filter("rank <= 2")
        .selectExpr(
            "ancestor AS offered_under",
            "branch AS offered_branch",
            "struct(-shared AS distance, best.personas, best.place AS path, column, shared) AS offer",
        )
    )

    small_cells = cells.filter(col("personas") < threshold).selectExpr(
        "*", "posexplode_outer(place) AS (depth, branch)"
    )
    join_condition = expr(
        "slice(place, 1, depth) = offered_under AND branch != offered_branch "
        f"AND offer.column != inside.category AND (offer.column = {TOTAL}) = (column = {TOTAL})"
    )
    best_matches = (
        small_cells.join(candidates, join_condition, "left")
        .groupBy("place", "column", "inside")
        .agg(F.min("offer").alias("offer"))
    )
    # If there is no partner (e.g. for a country-level cell), the swap recategorises or removes the person.
    first_category, second_category = categories[:2]
    fallback_expr = f"CASE WHEN column = {TOTAL} THEN {TOTAL} WHEN column = {first_category} THEN {second_category} ELSE {first_category} END"
    return best_matches.selectExpr(
        "inside",
        f"IF(offer IS NULL, struct(inside.path, {fallback_expr} AS column, -1 AS shared), "
        "struct(offer.path, offer.column, offer.shared)) AS partner",
    )
