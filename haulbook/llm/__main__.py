"""Command-line interface for the corpus operators: ``python -m haulbook.llm QUERY tables/ out/``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from haulbook.llm import queries
from haulbook.session import build_session
from haulbook.sinks.folders import overwrite_folder
from haulbook.sources.tables import Tables
from haulbook.storage import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "haulbook.llm", description="Apply a corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument("input", help="folder of input tables")
            subparser.add_argument(
                "output",
                help="folder to write the result to, as a table named like the query",
            )
    args = parser.parse_args(argv)
    spark = build_session(f"haulbook.llm {args.query}")
    with temporary_scratch(spark):
        result = getattr(queries, args.query)(spark, args.input)
        overwrite_folder(result, Tables(spark, args.output).path(args.query)).show(
            truncate=40
        )


if __name__ == "__main__":
    main()
