"""Registry of jobs and queries by name for the CLI, and lookup of their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

from hearthroll import streaming
from hearthroll.plans import (
    disclosure,
    estimation,
    hierarchy,
    ingest,
    load,
    quality,
    reports,
    revisions,
)

AREAS = (
    load,
    ingest,
    hierarchy,
    revisions,
    quality,
    reports,
    disclosure,
    estimation,
    streaming,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(area, name) for area in AREAS for name in area.__all__
}


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB query that computes the job's expected result from the input tables, if there is one.

    The query is read from ``<job name>.sql`` next to the job's module and prefixed with the definitions in
    ``plans/shared.sql``. Tests compare its result with the job's output; jobs never run it.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.is_file():
        return None
    shared_sql = (
        resources.files("hearthroll.plans").joinpath("shared.sql").read_text("utf-8")
    )
    return f"{shared_sql}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
