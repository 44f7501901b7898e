"""Command-line interface for loading tables, exporting files, ingesting dictionaries and running jobs by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from hearthroll.layout import STREET_COUNT
from hearthroll.plans.ingest.dictionaries import (
    load_code_edition,
    load_territory_edition,
)
from hearthroll.plans.load.export import export_operation
from hearthroll.plans.load.job import LoadConfig, run_load
from hearthroll.plans.load.person_table import PersonTable
from hearthroll.registry import JOBS
from hearthroll.session import get_session
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import TERRITORIES, Census, microdata_suffix
from hearthroll.sources.editions import read_numbered_lines
from hearthroll.storage import require_distinct_paths
from hearthroll.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthroll", description="Census microdata jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(command=handler)
        return cmd

    def add_io_args(
        cmd: argparse.ArgumentParser, output_required: bool = True
    ) -> argparse.ArgumentParser:
        cmd.add_argument(
            "--input",
            dest="input_location",
            required=True,
            help="folder of the input tables",
        )
        cmd.add_argument(
            "--output",
            dest="output_location",
            required=output_required,
            help="folder to write under",
        )
        return cmd

    load = add_io_args(add_command("load", _load))
    load.add_argument(
        "--dataset", required=True, help="database of the table; created if absent"
    )
    load.add_argument(
        "--table",
        required=True,
        help="table whose rows are replaced; created if absent",
    )
    load.add_argument(
        "--schema",
        dest="schema_path",
        help="JSON target schema; default: *schema.json in the input",
    )
    load.add_argument(
        "--operation-type",
        type=int,
        help="keep only this tipo_operativo, for a trial run",
    )
    load.add_argument(
        "--keep-zero-households",
        dest="zero_is_missing",
        action="store_false",
        help="do not turn cant_hog 0 into -1",
    )

    export = add_io_args(add_command("export", _export))
    export.add_argument(
        "--operation-type",
        type=int,
        default=STREET_COUNT,
        help="tipo_operativo to keep (default 1)",
    )

    dictionary = add_io_args(add_command("dictionary", _dictionary))
    dictionary.add_argument("kind", choices=("codes", "territories"))
    dictionary.add_argument(
        "file", help="the new edition, as a text file with a header line"
    )

    run = add_io_args(add_command("run", _run), output_required=False)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that the list command shows"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.add_argument(
        "--every",
        help='for a stream: keep looking for files at this interval, such as "1 minute"',
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="for a stream: the most files that a batch takes",
    )
    for subparser in (load, export, run):
        subparser.add_argument(
            "--suffix",
            default="",
            help="what follows the names of the three Parquet inputs",
        )

    expire = add_command("expire", _expire)
    expire.add_argument(
        "--output",
        dest="output_location",
        required=True,
        help="folder that the table was loaded to",
    )
    expire.add_argument("--dataset", required=True, help="database of the table")
    expire.add_argument("--table", required=True, help="name of the table")
    expire.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the last versions stay (default 1)",
    )

    add_command("list", _list)
    return parser


def _load(arguments: argparse.Namespace) -> None:
    """Load the nested person table and print the run's counters and hot keys."""
    config = LoadConfig(
        **{field.name: getattr(arguments, field.name) for field in fields(LoadConfig)}
    )
    report = run_load(get_session(), config)
    print(
        json.dumps({"counters": report.counters, "hot_keys": report.hot_keys}, indent=2)
    )


def _export(arguments: argparse.Namespace) -> None:
    """Export the records of one operation type as JSON Lines."""
    export_operation(
        get_session(),
        arguments.input_location,
        arguments.output_location,
        arguments.operation_type,
        arguments.suffix,
    )


def _dictionary(arguments: argparse.Namespace) -> None:
    """Load a hand-edited dictionary file into a clean table and quarantine invalid rows."""
    spark = get_session()
    require_distinct_paths(spark, arguments.input_location, arguments.output_location)
    lines_df = read_numbered_lines(spark, arguments.file)
    if arguments.kind == "codes":
        by_status = load_code_edition(lines_df, arguments.output_location).groupBy(
            "estado"
        )
    else:
        current_df = Census(spark, arguments.input_location).table(TERRITORIES)
        by_status = load_territory_edition(
            lines_df, current_df, arguments.output_location
        ).groupBy("cambio")
    by_status.count().show()


def _run(arguments: argparse.Namespace) -> None:
    """Run a job and preview its result. With --output, write the full result to resultados/JOB under that path."""
    job = JOBS[arguments.job]
    parameters = inspect.signature(job).parameters
    options = _parse_options(job, arguments.set)
    if "output" in parameters:
        options["output"] = arguments.output_location
    if "pace" in parameters:
        options["pace"] = Pace(arguments.every, arguments.files_per_batch)
    elif arguments.every or arguments.files_per_batch:
        raise SystemExit(f"{arguments.job} is not a stream")

    spark = get_session()
    with microdata_suffix(spark, arguments.suffix):
        result_df = job(spark, arguments.input_location, **options)
    if arguments.output_location:
        result_df = write_parquet(
            result_df, f"{arguments.output_location}/resultados/{arguments.job}"
        )
    result_df.show()


def _expire(arguments: argparse.Namespace) -> None:
    """Expire old versions of a person table and print the directories that can be deleted."""
    table = PersonTable(
        get_session(), arguments.output_location, arguments.dataset, arguments.table
    )
    for expired_dir in table.expire(arguments.keep):
        print(expired_dir)


def _list(arguments: argparse.Namespace) -> None:
    """List the available jobs with their options and descriptions."""
    lines = []
    for name, job in JOBS.items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_default_options(job).items()
        )
        lines += [name + options, f"    {inspect.getdoc(job).splitlines()[0]}"]
    print("\n".join(lines))


def _get_default_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's options (its keyword-only parameters) with their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _parse_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings, casting each value to the type of the option's default."""
    defaults, options = _get_default_options(job), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            options[name] = type(defaults[name])(value)
        except ValueError as error:
            raise SystemExit(f"Option {name}: {error}") from None
    return options
