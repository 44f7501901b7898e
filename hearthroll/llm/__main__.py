"""Run one of the corpus queries and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hearthroll.llm import queries
from hearthroll.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearthroll.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the result; it must not exist yet"
    )
    arguments = parser.parse_args(argv)
    getattr(queries, arguments.query)(get_session(), arguments.input).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
