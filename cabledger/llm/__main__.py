"""Run a predefined corpus query and save the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabledger.llm.queries import QUERIES
from cabledger.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="python -m cabledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.query(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
