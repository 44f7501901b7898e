"""Jobs that apply corrections and late-arriving data to stored tables and report the changes."""

from hearthroll.plans.revisions.comparisons import (
    dictionary_edition_impact,
    household_delivery_diff,
)
from hearthroll.plans.revisions.nested import (
    dwelling_revisions_refresh,
    late_household_backfill,
    person_table_catch_up,
)
from hearthroll.plans.revisions.persons import (
    person_revision_history,
    person_revisions_merge,
)
from hearthroll.plans.revisions.version_diff import person_table_version_diff

__all__ = [
    "dictionary_edition_impact",
    "dwelling_revisions_refresh",
    "household_delivery_diff",
    "late_household_backfill",
    "person_revision_history",
    "person_revisions_merge",
    "person_table_catch_up",
    "person_table_version_diff",
]
