"""Run one of the ready-made corpus queries on a data folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tauline.llm import queries
from tauline.session import get_or_create_session
from tauline.sources.versions import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and publish its rows to ``<output>/result``. Any files it writes go to ``<output>/files``."""
    parser = argparse.ArgumentParser(prog="python -m tauline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "--data", required=True, help="folder that holds the tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder to publish the result in"
            )
    args = parser.parse_args(argv)
    query = getattr(queries, args.name)
    spark = get_or_create_session(f"tauline {args.name}")
    query_kwargs = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    publish(query(spark, args.data, **query_kwargs), f"{args.output}/result").show()


if __name__ == "__main__":
    main()
