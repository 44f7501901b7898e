"""Data quality checks for codes, referential integrity between levels, and census responses."""

from hearthroll.plans.quality.answers import (
    age_heaping_index,
    household_edit_checks,
    item_nonresponse_rates,
    skip_pattern_violations,
)
from hearthroll.plans.quality.codes import (
    range_code_validation,
    territory_code_audit,
    unknown_code_report,
)
from hearthroll.plans.quality.overcount import households_counted_twice
from hearthroll.plans.quality.structure import (
    cross_level_location_mismatch,
    declared_count_reconciliation,
    repeated_key_report,
)

__all__ = [
    "age_heaping_index",
    "cross_level_location_mismatch",
    "declared_count_reconciliation",
    "household_edit_checks",
    "households_counted_twice",
    "item_nonresponse_rates",
    "range_code_validation",
    "repeated_key_report",
    "skip_pattern_violations",
    "territory_code_audit",
    "unknown_code_report",
]
