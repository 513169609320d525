"""Command-line interface: ``python -m cabledger COMMAND``.

Exits with status 1 if a data quality check fails, 2 if the arguments or input are invalid, and 3
on any other error. Schedulers should retry only on status 3.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cabledger.cli import jobs, questions
from cabledger.cli.invocation import Invocation
from cabledger.session import session_builder

log = logging.getLogger(__name__)

SUCCEEDED, CHECK_FAILED, REFUSED, ABORTED = range(4)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. No Spark session is needed, so ``--help`` is fast."""
    parser = argparse.ArgumentParser(
        prog="cabledger", description="Monthly trip files on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs.add_commands(subparsers)
    questions.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, reusing the active Spark session if there is one, and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabledger").setLevel(logging.INFO)
    builder = session_builder().config(map=dict(args.conf))
    try:
        spark = SparkSession.getActiveSession() or builder.getOrCreate()
        passed = args.command(Invocation(spark, args))
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        log.error("%s", exc)
        return REFUSED
    except Exception:
        log.exception("the command was aborted")
        return ABORTED
    return CHECK_FAILED if passed is False else SUCCEEDED
