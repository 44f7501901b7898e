"""The load job for the nested person table, with its side outputs and variants."""

from hearthroll.plans.load.export import street_operation_export
from hearthroll.plans.load.job import census_table_load, person_table_schema_change
from hearthroll.plans.load.leftovers import (
    dwellings_without_household,
    households_without_person,
)
from hearthroll.plans.load.lookup import clustered_table_lookup
from hearthroll.plans.load.monitoring import hot_join_keys, load_stage_counters
from hearthroll.plans.load.orders import order_hierarchy_load
from hearthroll.plans.load.rejects import required_id_rejects

__all__ = [
    "census_table_load",
    "clustered_table_lookup",
    "dwellings_without_household",
    "hot_join_keys",
    "households_without_person",
    "load_stage_counters",
    "order_hierarchy_load",
    "person_table_schema_change",
    "required_id_rejects",
    "street_operation_export",
]
