"""Report tables for dashboards and publications.

Reports aggregate on raw codes, then look up names and descriptions for the small aggregated result.
Window functions and exact medians also run on aggregated counts, never on person-level rows.
"""

from hearthroll.plans.reports.dashboards import (
    field_association_matrix,
    nested_field_distribution,
    person_field_distribution,
    sex_age_marital_cube,
)
from hearthroll.plans.reports.families import (
    couple_age_gap,
    fertility_by_age,
    household_composition,
)
from hearthroll.plans.reports.housing import (
    children_digital_access,
    dwelling_vacancy_by_commune,
    housing_deficit_by_commune,
    main_heating_fuel_by_commune,
    overcrowding_by_tenure,
    service_deprivation_index,
)
from hearthroll.plans.reports.mobility import (
    commuting_balance,
    commuting_zones,
    foreign_origin_ranking,
    migration_flow_matrix,
    migration_projection,
    residential_segregation_index,
)
from hearthroll.plans.reports.population import (
    age_sex_pyramid,
    commune_age_indicators,
    literacy_standardised_rates,
    religion_by_region_crosstab,
    territory_population_rollup,
)
from hearthroll.plans.reports.previews import (
    approx_age_quantiles,
    approx_distinct_units,
    approx_heavy_keys,
)
from hearthroll.plans.reports.work import (
    industry_location_quotients,
    labour_force_indicators,
)

__all__ = [
    "age_sex_pyramid",
    "approx_age_quantiles",
    "approx_distinct_units",
    "approx_heavy_keys",
    "children_digital_access",
    "commune_age_indicators",
    "commuting_balance",
    "commuting_zones",
    "couple_age_gap",
    "dwelling_vacancy_by_commune",
    "fertility_by_age",
    "field_association_matrix",
    "foreign_origin_ranking",
    "household_composition",
    "housing_deficit_by_commune",
    "industry_location_quotients",
    "labour_force_indicators",
    "literacy_standardised_rates",
    "main_heating_fuel_by_commune",
    "migration_flow_matrix",
    "migration_projection",
    "nested_field_distribution",
    "overcrowding_by_tenure",
    "person_field_distribution",
    "religion_by_region_crosstab",
    "residential_segregation_index",
    "service_deprivation_index",
    "sex_age_marital_cube",
    "territory_population_rollup",
]
