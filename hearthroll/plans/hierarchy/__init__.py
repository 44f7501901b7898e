"""Intermediate load steps as standalone outputs: decoded levels, groupings, rosters and parent links."""

from hearthroll.plans.hierarchy.decoded import (
    dwellings_decoded,
    households_with_dwelling,
    persons_decoded_wide,
)
from hearthroll.plans.hierarchy.grouped import (
    dwelling_household_cogroup,
    first_household_per_dwelling,
    persons_deduplicated,
)
from hearthroll.plans.hierarchy.links import null_safe_key_link, person_link_routing
from hearthroll.plans.hierarchy.rosters import household_rosters, roster_members_decoded

__all__ = [
    "dwelling_household_cogroup",
    "dwellings_decoded",
    "first_household_per_dwelling",
    "household_rosters",
    "households_with_dwelling",
    "null_safe_key_link",
    "person_link_routing",
    "persons_decoded_wide",
    "persons_deduplicated",
    "roster_members_decoded",
]
