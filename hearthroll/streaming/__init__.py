"""Structured Streaming jobs that process feed files as they arrive.

No job uses a watermark, because late revisions must never be dropped. Each job stores its checkpoint
and tables under its ``output`` folder and resumes from there on restart.
"""

from hearthroll.streaming.households import stream_household_upsert
from hearthroll.streaming.intake import stream_daily_intake
from hearthroll.streaming.persons import stream_person_decode
from hearthroll.streaming.population import stream_commune_population
from hearthroll.streaming.visits import stream_visit_match

__all__ = [
    "stream_commune_population",
    "stream_daily_intake",
    "stream_household_upsert",
    "stream_person_decode",
    "stream_visit_match",
]
