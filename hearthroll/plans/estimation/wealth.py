"""Asset-based wealth index for a census with no income data (Filmer and Pritchett, 2001)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    when,
)

from hearthroll.layout import HOUSEHOLDS, PERSONS, PRIVATE
from hearthroll.plans.homes import with_dwelling
from hearthroll.session import materialize
from hearthroll.sources.census import Census

QUINTILES = 5
# Maximum code per column: a household has the asset if its response is between 1 and that code.
_HOUSEHOLD_ASSETS = dict.fromkeys(HOUSEHOLDS.sections["servicios"], 1)
_DWELLING_ASSETS = {
    "p6_fuente_agua": 1,
    "p10_basura": 1,
    "p4a_mat_paredes": 1,
    "p8_serv_hig": 3,
}
_ASSETS = _HOUSEHOLD_ASSETS | _DWELLING_ASSETS
_BEDROOMS = "p5_num_dormitorios"
_MOST_BEDROOMS = 6
_INDICATORS = (*_ASSETS, _BEDROOMS)


def household_wealth_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each private household's wealth index and population-weighted quintile.

    The index is the first principal component of eight assets and bedrooms per member, each standardised
    over the households that have a dwelling and persons. Households with the same index share a quintile.
    """
    census = Census(spark, folder)
    households = census.units(
        HOUSEHOLDS, "comuna", "tipo_operativo", *_HOUSEHOLD_ASSETS
    )
    private = households.filter(col("tipo_operativo") == PRIVATE)
    sizes = (
        census.identified(PERSONS)
        .groupBy(*HOUSEHOLDS.key)
        .agg(count_distinct("id_persona").alias("miembros"))
    )
    joined = with_dwelling(
        census, private, [*_DWELLING_ASSETS, _BEDROOMS], "inner"
    ).join(sizes, list(HOUSEHOLDS.key))
    joined = joined.select("*", "vivienda.*")

    asset_exprs = (
        f"IF({name} BETWEEN 1 AND {max_code}, 1D, 0D) AS {name}"
        for name, max_code in _ASSETS.items()
    )
    bedrooms_expr = f"IF({_BEDROOMS} BETWEEN 1 AND {_MOST_BEDROOMS}, {_BEDROOMS}, 0) / miembros AS {_BEDROOMS}"
    indicators = materialize(
        joined.selectExpr(
            *HOUSEHOLDS.key, "comuna", "miembros", *asset_exprs, bedrooms_expr
        )
    )
    # Pre-aggregate, since cardinality is low: 256 asset combinations times the distinct bedrooms-per-member ratios.
    totals = expr("count(*) AS n"), expr("sum(miembros) AS people")
    pattern_counts = materialize(indicators.groupBy(*_INDICATORS).agg(*totals))

    index = _first_principal_component(pattern_counts)
    scored = indicators.select(
        *HOUSEHOLDS.key, "comuna", "miembros", index.alias("indice")
    )
    bounds = _quintile_lower_bounds(
        pattern_counts.groupBy(index.alias("indice")).agg(
            F.sum("people").alias("people")
        )
    )
    cases = (
        when(col("indice") >= bound, quintile)
        for quintile, bound in sorted(bounds.items(), reverse=True)
    )
    return scored.withColumn("quintil", coalesce(*cases, lit(1)))


def _first_principal_component(pattern_counts: DataFrame) -> Column:
    """Return the first principal component score as a column expression.

    Only the indicators' moments and a non-constant flag for each are collected to the driver.
    """
    terms = ("1D", *_INDICATORS)
    products = ", ".join(f"sum(n * {a} * {b}) / sum(n)" for a in terms for b in terms)
    non_constant = ", ".join(f"min({name}) < max({name})" for name in _INDICATORS)
    products, non_constant = pattern_counts.selectExpr(
        f"array({products})", f"array({non_constant})"
    ).first()
    if not any(non_constant):
        return lit(0.0)
    moments = np.reshape(products, (len(terms), -1))[
        np.ix_([True, *non_constant], [True, *non_constant])
    ]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    stddevs = np.sqrt(covariance.diagonal())
    loadings = np.linalg.eigh(covariance / np.outer(stddevs, stddevs)).eigenvectors[
        :, -1
    ]
    weights = loadings * (1 if loadings.sum() >= 0 else -1) / stddevs
    names = (
        name for name, has_variance in zip(_INDICATORS, non_constant) if has_variance
    )
    return sum(
        (col(name) - mean) * weight
        for name, mean, weight in zip(names, means.tolist(), weights.tolist())
    )


def _quintile_lower_bounds(scores: DataFrame) -> dict[int, float]:
    """Return the minimum index of each non-empty quintile. Persons tied on the index get their midrank."""
    running_total = F.sum("people").over(Window.orderBy("indice"))
    doubled_rank = 2 * running_total - col("people")
    total = F.sum("people").over(Window.partitionBy())
    ranked = scores.withColumn(
        "quintile", 1 + call_function("div", QUINTILES * doubled_rank, 2 * total)
    )
    return dict(ranked.groupBy("quintile").agg(F.min("indice")).collect())
