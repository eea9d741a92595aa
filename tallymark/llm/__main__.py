"""Run a built-in corpus report and write its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymark.llm import queries
from tallymark.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m tallymark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=report.__doc__)
            subparser.set_defaults(report=report)
            subparser.add_argument(
                "--data", required=True, help="the folder of Parquet input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="the result goes to OUTPUT/REPORT"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallymark").getOrCreate()
    Lake(spark, args.output).replace(
        args.report.__name__, args.report(spark, args.data)
    ).show()


if __name__ == "__main__":
    main()
