"""Tests that each job's output exactly matches its reference SQL, where defined."""

from __future__ import annotations

import pytest

from hearthroll.registry import JOBS, get_reference_sql
from tests.compare import assert_matches_reference_sql, sorted_tuples

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_small_census(spark, small, name):
    assert_matches_reference_sql(JOBS[name], JOBS[name](spark, small), small)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_skew_handling(
    spark, awkward, as_if_large, name
):
    assert_matches_reference_sql(JOBS[name], JOBS[name](spark, awkward), awkward)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(JOBS[name], result_df, empty)
    elif name == "approx_distinct_units":
        assert sorted_tuples(result_df) == [(0, None, None, 0, 0, 0, 0)]
    else:
        assert result_df.isEmpty()
