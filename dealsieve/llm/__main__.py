"""Command-line interface: `python -m dealsieve.llm QUERY --input FOLDER --output FOLDER`."""

import argparse
import inspect

from dealsieve.llm import queries
from dealsieve.session import build_session
from dealsieve.sources.output import Output


def main() -> None:
    """Run one corpus query, save its result as a table of the same name, and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="dealsieve.llm", description="Prepare a text corpus with Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--input", required=True, help="folder that holds the input tables"
            )
            subparser.add_argument("--output", required=True, help="folder to write to")
            subparser.add_argument(
                "--master", help="Spark master, if not set by spark-submit"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(args.master) as spark:
        Output(spark, args.output).table(args.name, args.query(spark, args.input)).show(
            truncate=40
        )


if __name__ == "__main__":
    main()
