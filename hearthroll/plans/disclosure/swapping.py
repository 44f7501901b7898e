"""Targeted record swapping: dwellings with an identifiable person swap locations with others of the same size.

Dwellings are paired by sort position, which avoids pairwise comparisons within each size group.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LEVELS,
    PERSONS,
    PRIVATE,
    TERRITORY,
    Level,
)
from hearthroll.operators.joins import salted_join
from hearthroll.operators.ordering import with_window_stats
from hearthroll.plans.disclosure.microdata import KNOWN_QUASI_IDENTIFIERS
from hearthroll.session import materialize, output_folder, run_concurrently
from hearthroll.sinks.files import write_json_lines, write_units
from hearthroll.sources.census import Census
from hearthroll.storage import require_distinct_paths

_DWELLING_KEY = list(DWELLINGS.key)
_SIZE_COLUMNS = ["n_hogares", "n_personas"]

log = logging.getLogger(__name__)


def targeted_record_swapping(
    spark: SparkSession, folder: str, output: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Swap at-risk dwellings with same-size dwellings in other communes, write the release, and return the swaps.

    A private dwelling is at risk if any resident has unique quasi-identifiers within the commune. Partners have
    equal household and person counts, so commune totals are preserved. The three released tables keep their
    input names. The returned DataFrame is confidential because it contains the pairs and original locations.
    ``informe/sin_pareja`` reports the number of unmatched at-risk dwellings.
    """
    census, output = Census(spark, folder, verify=True), output_folder(spark, output)
    require_distinct_paths(spark, folder, output)

    def materialize_units(level: Level) -> DataFrame:
        columns = census.rows(level).columns
        return materialize(
            census.units(
                level, *(name for name in columns if name not in level.key)
            ).select(*columns)
        )

    units_by_level = dict(
        zip(
            LEVELS,
            run_concurrently(
                spark, *(partial(materialize_units, level) for level in LEVELS)
            ),
        )
    )
    dwellings = materialize(_assess_disclosure_risk(units_by_level))
    pairs = materialize(_pairs(dwellings.filter("eligible"), seed))
    swaps = dwellings.join(pairs, _DWELLING_KEY, "left")

    def write_release(level: Level) -> None:
        joined = salted_join(units_by_level[level], pairs.drop("pareja"), _DWELLING_KEY)
        swapped = joined.withColumns(
            {
                name: expr(f"IF(destino IS NULL, {name}, destino.{name})")
                for name in TERRITORY
            }
        )
        write_units(swapped.drop("destino"), level, output)

    def report_unmatched() -> None:
        counts = swaps.selectExpr(
            "count_if(riesgo) AS con_riesgo",
            "count_if(riesgo AND pareja IS NULL) AS sin_pareja",
        )
        report = write_json_lines(counts, f"{output}/informe/sin_pareja")
        log.info("Of %d risky dwellings, %d found no partner", *report.first())

    run_concurrently(
        spark, report_unmatched, *(partial(write_release, level) for level in LEVELS)
    )
    return swaps.select(
        *_DWELLING_KEY,
        *_SIZE_COLUMNS,
        "riesgo",
        "origen",
        "pareja",
        coalesce("destino", "origen").alias("destino"),
    )


def _assess_disclosure_risk(units_by_level: dict[Level, DataFrame]) -> DataFrame:
    """Return each dwelling's location and size, with flags for swappable (``eligible``) and at risk (``riesgo``)."""
    residents = salted_join(
        units_by_level[PERSONS].drop("comuna"),
        units_by_level[DWELLINGS].select(*_DWELLING_KEY, "comuna"),
        _DWELLING_KEY,
        "inner",
    )
    equivalence_classes = residents.groupBy(*KNOWN_QUASI_IDENTIFIERS).agg(
        count("*").alias("alike"), F.min(*_DWELLING_KEY).alias(*_DWELLING_KEY)
    )
    dwellings = units_by_level[DWELLINGS].join(
        equivalence_classes.filter("alike = 1")
        .select(*_DWELLING_KEY, "alike")
        .distinct(),
        _DWELLING_KEY,
        "left",
    )
    for level, count_col in zip((HOUSEHOLDS, PERSONS), _SIZE_COLUMNS):
        dwellings = dwellings.join(
            units_by_level[level]
            .groupBy(*_DWELLING_KEY)
            .agg(count("*").alias(count_col)),
            _DWELLING_KEY,
            "left",
        )
    is_eligible = (
        col("tipo_operativo").eqNullSafe(PRIVATE)
        & (col("n_personas") > 0)
        & isnotnull("comuna")
    )
    return dwellings.fillna(0, _SIZE_COLUMNS).select(
        *_DWELLING_KEY,
        *_SIZE_COLUMNS,
        "comuna",
        struct(*TERRITORY).alias("origen"),
        is_eligible.alias("eligible"),
        (is_eligible & isnotnull("alike")).alias("riesgo"),
    )


def _pairs(eligible: DataFrame, seed: int) -> DataFrame:
    """Compute a maximal matching and return each matched dwelling's partner (``pareja``) and location (``destino``).

    Within each size group, at-risk dwellings are sorted by commune, with the largest commune first. Each is paired
    with the dwelling one stride ahead: half the group or the largest commune's count, whichever is greater. Any
    unmatched dwellings then belong to a single commune, and are paired with safe dwellings from other communes.
    """
    eligible = eligible.withColumn("ticket", xxhash64(*_DWELLING_KEY, lit(seed)))
    at_risk = eligible.filter("riesgo")
    commune_counts = at_risk.groupBy(*_SIZE_COLUMNS, "comuna").count()
    largest_communes = commune_counts.groupBy(*_SIZE_COLUMNS).agg(
        F.max(struct("count", "comuna")).alias("fullest")
    )
    commune_sort_key = when(
        col("comuna") != col("fullest.comuna"),
        xxhash64("comuna", *_SIZE_COLUMNS, lit(seed)),
    )
    at_risk = salted_join(
        at_risk, materialize(largest_communes), _SIZE_COLUMNS, "inner"
    ).withColumn("turn", commune_sort_key)
    at_risk = with_window_stats(
        at_risk, _SIZE_COLUMNS, ["turn", "comuna", "ticket", *_DWELLING_KEY]
    )
    at_risk = at_risk.withColumn(
        "stride", expr("greatest((total + 1) div 2, fullest.count)")
    )
    slot_exprs = (
        "preceding % stride AS slot",
        "preceding < stride AND preceding + stride >= total AS alone",
    )
    at_risk = materialize(
        at_risk.selectExpr(*_DWELLING_KEY, *_SIZE_COLUMNS, "origen", *slot_exprs)
    )

    unmatched_stats = (
        at_risk.filter("alone")
        .groupBy(*_SIZE_COLUMNS)
        .agg(
            expr("min(origen.comuna) AS outside"),
            expr("min(slot) AS first_slot"),
            expr("count(*) AS wanted"),
        )
    )
    safe_partners = salted_join(
        eligible.filter("NOT riesgo"),
        materialize(unmatched_stats),
        _SIZE_COLUMNS,
        "inner",
    ).filter("comuna != outside")
    safe_partners = with_window_stats(
        safe_partners, _SIZE_COLUMNS, ["ticket", *_DWELLING_KEY], sample_of=eligible
    ).filter("preceding < wanted")
    slot_assignments = at_risk.drop("alone").union(
        safe_partners.selectExpr(
            *_DWELLING_KEY, *_SIZE_COLUMNS, "origen", "first_slot + preceding AS slot"
        )
    )

    dwelling = struct(*_DWELLING_KEY, "origen")
    slot_window = Window.partitionBy(*_SIZE_COLUMNS, "slot").orderBy(*_DWELLING_KEY)
    paired = slot_assignments.withColumn(
        "other",
        coalesce(lag(dwelling).over(slot_window), lead(dwelling).over(slot_window)),
    )
    return paired.filter("other IS NOT NULL").selectExpr(
        *_DWELLING_KEY, "other.id_vivienda AS pareja", "other.origen AS destino"
    )
