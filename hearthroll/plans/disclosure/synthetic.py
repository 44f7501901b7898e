"""Generate synthetic dwellings, households and persons that preserve the structure of the real census.

Each level is modelled conditionally on its parent level. The release is sampled only from the fitted
distributions and uses new ids, so no row corresponds to a real unit. Rare values and small groups are
excluded from the model. This is a threshold rule, not differential privacy.

Sizes are modelled in bins that meet the same threshold. A parent too large for any bin, such as a
catch-all household, is treated as an outlier rather than a real home. Its children are modelled separately,
each using its own commune, and released under placeholder parents that contain only ids and counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from hearthroll.functions.numbers import age_group, floor_div
from hearthroll.layout import DWELLINGS, HEAD, HOUSEHOLDS, LEVELS, PERSONS, Level
from hearthroll.operators.groups import union_all
from hearthroll.operators.joins import salted_join
from hearthroll.plans.disclosure.network import (
    Dependencies,
    BayesianNetwork,
    count_cells,
)
from hearthroll.plans.disclosure.sizes import SizeDistribution
from hearthroll.session import materialize, output_folder, run_concurrently
from hearthroll.sinks.files import write_units
from hearthroll.sources.census import Census
from hearthroll.storage import require_distinct_paths

MIN_SUPPORT = 10

DWELLING_DEPENDENCIES = {
    "p3b_estado_ocupacion": ("tipo_operativo", "region"),
    "p3a_estado_ocupacion": ("p3b_estado_ocupacion",),
    "cant_hog": ("p3b_estado_ocupacion", "tipo_operativo"),
    "p2_tipo_vivienda": ("tipo_operativo", "region"),
    "p6_fuente_agua": ("p3b_estado_ocupacion", "comuna"),
    "p8_serv_hig": ("p6_fuente_agua", "p2_tipo_vivienda"),
    "p10_basura": ("p6_fuente_agua", "p8_serv_hig"),
    "indice_hacinamiento": ("p3b_estado_ocupacion", "cant_hog", "p2_tipo_vivienda"),
}
# The head's attributes are sampled with the household. Conditioning on them keeps its members correlated.
HOUSEHOLD_DEPENDENCIES = {
    "members": ("tipo_operativo", "indice_hacinamiento"),
    "tipologia_hogar": ("members", "tipo_operativo"),
    "head_age": ("tipologia_hogar", "members"),
    "head_sex": ("tipologia_hogar", "head_age"),
    "head_origin": ("tipo_operativo", "comuna"),
    "p12_tenencia_viv": ("tipo_operativo", "head_age", "head_origin"),
    "p13_comb_cocina": ("tipo_operativo", "region", "p6_fuente_agua"),
    "p14_comb_calefaccion": ("p13_comb_cocina", "region"),
    "p15d_serv_internet_fija": ("tipo_operativo", "comuna"),
    "p15b_serv_compu": ("p15d_serv_internet_fija", "head_age"),
    "p15a_serv_tel_movil": ("p15b_serv_compu", "head_age"),
    "p15e_serv_internet_movil": ("p15a_serv_tel_movil", "p15d_serv_internet_fija"),
}
PERSON_DEPENDENCIES = {
    "parentesco": ("tipo_operativo", "seat", "tipologia_hogar"),
    "edad": ("parentesco", "head_age"),
    "sexo": ("parentesco", "head_sex"),
    "p23_est_civil": ("edad", "parentesco", "tipologia_hogar"),
    "p25_lug_nacimiento_rec": ("head_origin", "parentesco"),
    "p27_nacionalidad": ("p25_lug_nacimiento_rec",),
    "p31_religion": ("edad", "region"),
    "p37_alfabet": ("edad",),
    "depend_econ_deficit_hab": ("edad", "sexo"),
}
_INHERITED_DWELLING_COLUMNS = (
    "comuna",
    "tipo_operativo",
    "p6_fuente_agua",
    "indice_hacinamiento",
)
_INHERITED_HOUSEHOLD_COLUMNS = (
    "comuna",
    "tipo_operativo",
    "tipologia_hogar",
    "head_age",
    "head_sex",
    "head_origin",
)
# A member's position in the household roster: first, second, third, or fourth and later.
_MEMBER_POSITION_EXPR = "least(id_persona, 4) AS seat"
# Normally inherited from the parent. Children of outlier parents use their own values instead.
_LOCATION_COLUMNS = ("comuna", "tipo_operativo")


def synthetic_microdata_release(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    seed: int = 0,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Fit the model, write a synthetic census with the same number of dwellings, and return its persons.

    The three tables keep the input names and main columns, so they can be loaded like real data.
    """
    census, output = Census(spark, folder), output_folder(spark, output)
    require_distinct_paths(spark, folder, output)
    network, dwelling_sizes, household_sizes = _fit_synthesis_model(census, min_support)

    # Ids go to regular dwellings first, then outlier dwellings, then the dwellings that hold outlier households.
    num_regular = max(0, dwelling_sizes.parents - household_sizes.outsized)
    locations = _sample_locations(
        network,
        DWELLINGS,
        spark.range(num_regular).selectExpr("id", "id + 1 AS id_vivienda"),
        num_regular,
    )
    # Use low-discrepancy rather than random quantiles for the columns that determine a commune's population.
    dwelling_index = col("id_vivienda") + seed
    household_index = col("id_vivienda") * col("id_hogar") + seed
    quantiles = dict(
        p3b_estado_ocupacion=_low_discrepancy_quantile(dwelling_index, 2),
        cant_hog=_low_discrepancy_quantile(dwelling_index, 3),
        indice_hacinamiento=_low_discrepancy_quantile(dwelling_index, 7),
    )
    dwellings = network.draw(
        locations, DWELLING_DEPENDENCIES, DWELLINGS.key, seed, **quantiles
    )
    dwellings = materialize(
        dwellings.withColumn(
            "cant_hog",
            dwelling_sizes.drawn(
                col("cant_hog"), _low_discrepancy_quantile(dwelling_index, 11)
            ),
        )
    )

    outlier_children = _sample_outlier_children(
        spark, network, HOUSEHOLDS, dwelling_sizes, num_regular
    )
    households = union_all(
        [_explode_children(dwellings, "cant_hog", "id_hogar"), *outlier_children]
    )
    households = network.draw(
        households,
        HOUSEHOLD_DEPENDENCIES,
        HOUSEHOLDS.key,
        seed,
        members=_low_discrepancy_quantile(household_index, 13),
    )
    households = materialize(
        households.withColumn(
            "members",
            household_sizes.drawn(
                col("members"), _low_discrepancy_quantile(household_index, 19)
            ),
        )
    )

    outlier_children = _sample_outlier_children(
        spark, network, PERSONS, household_sizes, num_regular + dwelling_sizes.outsized
    )
    roster = union_all(
        [_explode_children(households, "members", "id_persona"), *outlier_children]
    ).selectExpr("*", _MEMBER_POSITION_EXPR)
    persons = network.draw(roster, PERSON_DEPENDENCIES, PERSONS.key, seed)

    placeholder_households = (
        df.groupBy(*HOUSEHOLDS.key).agg(count("*").alias("members"))
        for df in outlier_children
    )
    households = union_all([households, *placeholder_households])
    counts = households.groupBy(*DWELLINGS.key).agg(
        count("*").alias("cant_hog"), F.sum("members").alias("cant_per")
    )
    dwellings = dwellings.drop("cant_hog").join(counts, list(DWELLINGS.key), "full")
    dwellings = dwellings.withColumns(
        {name: zeroifnull(name).try_cast("int") for name in ("cant_hog", "cant_per")}
    )
    tables = zip(LEVELS, (dwellings, households, persons))
    write_tasks = (
        partial(write_units, df.select(*level.columns), level, output)
        for level, df in tables
    )
    return run_concurrently(spark, *write_tasks)[-1]


def _fit_synthesis_model(
    census: Census, min_support: int
) -> tuple[BayesianNetwork, SizeDistribution, SizeDistribution]:
    """Fit the network and the dwelling and household size distributions, excluding orphan records."""
    households, persons = run_concurrently(
        census.spark,
        *(
            partial(materialize, _select_with_own_location(census, level))
            for level in (HOUSEHOLDS, PERSONS)
        ),
    )
    household_counts = households.groupBy(*DWELLINGS.key).agg(
        count("*").alias("households")
    )
    dwellings = _with_province_and_region(census.units(DWELLINGS)).join(
        household_counts, list(DWELLINGS.key), "left"
    )
    dwellings = materialize(dwellings.fillna({"households": 0}))
    dwelling_sizes = SizeDistribution.learn(dwellings, "households", min_support)

    head_id = when(col("parentesco") == HEAD, col("id_persona"))
    member_stats = persons.groupBy(*HOUSEHOLDS.key).agg(
        count("*").alias("persons"),
        min_by(age_group(5), head_id).alias("head_age"),
        min_by("sexo", head_id).alias("head_sex"),
        min_by("p25_lug_nacimiento_rec", head_id).alias("head_origin"),
    )
    households = households.join(member_stats, list(HOUSEHOLDS.key), "left").fillna(
        {"persons": 0}
    )
    parent_attributes = dwellings.select(
        *DWELLINGS.key, "households", *_INHERITED_DWELLING_COLUMNS
    )
    households = salted_join(
        households,
        parent_attributes,
        DWELLINGS.key,
        "inner",
        hot=census.hot_keys(HOUSEHOLDS, DWELLINGS),
    )
    in_outlier_dwelling = col("households") > dwelling_sizes.limit
    households = materialize(
        _override_outlier_context(
            households, HOUSEHOLDS, in_outlier_dwelling, _INHERITED_DWELLING_COLUMNS
        )
    )
    household_sizes = SizeDistribution.learn(households, "persons", min_support)

    parent_attributes = households.select(
        *HOUSEHOLDS.key, "persons", *_INHERITED_HOUSEHOLD_COLUMNS
    )
    persons = salted_join(
        persons,
        parent_attributes,
        HOUSEHOLDS.key,
        "inner",
        hot=census.hot_keys(PERSONS, HOUSEHOLDS),
    )
    in_outlier_household = col("persons") > household_sizes.limit
    persons = _override_outlier_context(
        persons, PERSONS, in_outlier_household, _INHERITED_HOUSEHOLD_COLUMNS
    ).selectExpr("*", _MEMBER_POSITION_EXPR)

    dwellings = dwellings.filter(~in_outlier_dwelling).withColumn(
        "cant_hog", dwelling_sizes.class_of(col("households"))
    )
    regular_households = households.filter(~in_outlier_household).withColumn(
        "members", household_sizes.class_of(col("persons"))
    )
    cell_counts = union_all(
        [
            count_cells(
                dwellings.withColumnsRenamed(
                    dict(zip(_LOCATION_COLUMNS, _location_dependencies(DWELLINGS)))
                ),
                _location_dependencies(DWELLINGS),
            ),
            count_cells(
                households.filter(in_outlier_dwelling),
                _location_dependencies(HOUSEHOLDS),
            ),
            count_cells(
                persons.filter(in_outlier_household), _location_dependencies(PERSONS)
            ),
            count_cells(dwellings, DWELLING_DEPENDENCIES),
            count_cells(regular_households, HOUSEHOLD_DEPENDENCIES),
            count_cells(persons, PERSON_DEPENDENCIES),
        ]
    )
    return BayesianNetwork(cell_counts, min_support), dwelling_sizes, household_sizes


def _location_dependencies(level: Level) -> Dependencies:
    """Return the dependencies of ``_LOCATION_COLUMNS``, prefixed by level, for units that do not inherit them."""
    commune_col, operation_col = (
        f"{level.record}_{name}" for name in _LOCATION_COLUMNS
    )
    return {commune_col: (), operation_col: (commune_col,)}


def _select_with_own_location(census: Census, level: Level) -> DataFrame:
    return census.units(level, *_LOCATION_COLUMNS, *level.questions).withColumnsRenamed(
        dict(zip(_LOCATION_COLUMNS, _location_dependencies(level)))
    )


def _override_outlier_context(
    children: DataFrame,
    level: Level,
    has_outlier_parent: Column,
    inherited_cols: Sequence[str],
) -> DataFrame:
    """For children of outlier parents, use their own location and set the other ``inherited_cols`` to null."""
    own_location = dict(zip(_LOCATION_COLUMNS, map(col, _location_dependencies(level))))
    return _with_province_and_region(
        children.withColumns(
            {
                name: when(~has_outlier_parent, col(name)).otherwise(
                    own_location.get(name)
                )
                for name in inherited_cols
            }
        )
    )


def _low_discrepancy_quantile(index: Column, prime: int) -> Column:
    """Return quantiles that cover [0, 1) evenly over any index range. Different primes give independent sequences."""
    return pmod(index * prime**0.5, 1)


def _sample_locations(
    network: BayesianNetwork, level: Level, df: DataFrame, num_rows: int
) -> DataFrame:
    """Assign locations to rows with ``id`` in [0, ``num_rows``), giving every commune its exact share."""
    quantiles = (col("id") + 0.5) / max(num_rows, 1), _low_discrepancy_quantile(
        col("id"), 5
    )
    df = network.draw(
        df,
        _location_dependencies(level),
        level.key,
        seed=0,
        **dict(zip(_location_dependencies(level), quantiles)),
    )
    return _with_province_and_region(
        df.withColumnsRenamed(
            dict(zip(_location_dependencies(level), _LOCATION_COLUMNS))
        )
    ).drop("id")


def _sample_outlier_children(
    spark: SparkSession,
    network: BayesianNetwork,
    level: Level,
    sizes: SizeDistribution,
    id_offset: int,
) -> list[DataFrame]:
    """Generate any children of outlier parents, split evenly over one dwelling per outlier, numbered after ``id_offset``."""
    if not sizes.outsized:
        return []
    id_exprs = dict.fromkeys(level.key, lit(1).cast("bigint"))
    id_exprs |= {"id_vivienda": id_offset + 1 + col("id") % sizes.outsized}
    id_exprs |= {level.key[-1]: floor_div(col("id"), sizes.outsized) + 1}
    return [
        _sample_locations(
            network, level, spark.range(sizes.apart).withColumns(id_exprs), sizes.apart
        )
    ]


def _with_province_and_region(df: DataFrame) -> DataFrame:
    """Derive the province and region from the commune code's prefix."""
    commune = col("comuna")
    return df.withColumns(
        {
            "provincia": floor_div(commune, 100).cast("int"),
            "region": floor_div(commune, 1000).cast("int"),
        }
    )


def _explode_children(parents: DataFrame, count_col: str, id_col: str) -> DataFrame:
    """Explode each parent into one row per child, with child ids starting at 1."""
    child_ids = sequence(lit(1).cast("bigint"), col(count_col).cast("bigint"))
    return parents.filter(col(count_col) > 0).withColumn(id_col, explode(child_ids))
