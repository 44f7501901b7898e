"""Ingestion jobs: parse raw text lines into typed tables, quarantine invalid lines and deduplicate by key."""

from hearthroll.plans.ingest.deduplication import census_deduplication
from hearthroll.plans.ingest.dictionaries import (
    code_dictionary_load,
    territory_dictionary_load,
)
from hearthroll.plans.ingest.household_files import household_file_ingest

__all__ = [
    "census_deduplication",
    "code_dictionary_load",
    "household_file_ingest",
    "territory_dictionary_load",
]
