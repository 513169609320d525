"""Shared CLI options and the execution context passed to each command."""

import argparse
import inspect
from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cabledger.months import Month
from cabledger.plans.checking import MART_CHECKS
from cabledger.sources.files import Location
from cabledger.sources.selection import Selection
from cabledger.sources.warehouse import Warehouse
from cabledger.sources.zone_csv import read_zone_csv, get_valid_zones
from cabledger.streaming.runner import run_available_now

MONTH_ARG = {"type": Month.parse, "metavar": "YYYY-MM"}
FLAG_ARG = {"action": "store_true"}

# Supported output formats, with the writer options needed to preserve string values exactly.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def spark_setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` Spark config entry."""
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "--input": {"required": True, "help": "landing folder with the monthly files"},
    "--output": {
        "required": True,
        "help": "folder for the cleaned year=YYYY/month=M folders",
    },
    "--warehouse": {"required": True, "help": "folder that holds the tables"},
    "--database": {
        "default": "taxi",
        "help": "catalog database of the tables (default: taxi)",
    },
    "--archive": {
        "required": True,
        "help": "folder with the Parquet tables of an archive",
    },
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files of trip rows appear",
    },
    "--cleaned": {"help": "folder of cleaned months (default: WAREHOUSE/cleaned)"},
    "--csv": {"required": True, "help": "zone lookup CSV file"},
    "--zones": {"help": "zone lookup CSV file that replaces the lookup in this run"},
    "--year-month": {**MONTH_ARG, "required": True},
    "--revision": {
        "type": int,
        "help": "edition of the month (default: the first delivery)",
    },
    "--first": {**MONTH_ARG, "required": True},
    "--last": {**MONTH_ARG, "required": True},
    "--months": {**MONTH_ARG, "nargs": "+", "help": "only these months (default: all)"},
    "--date": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--valid-from": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "when the edition came into force (default, for the first one: always)",
    },
    "--append": {**FLAG_ARG, "help": "add to the month instead of replacing it"},
    "--incremental": {**FLAG_ARG, "help": "rebuild only this month of the marts"},
    "--stale": {
        **FLAG_ARG,
        "help": "rebuild only the months that are found to be out of date",
    },
    "--screen": {**FLAG_ARG, "help": "hold back files that look misnamed or cut short"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, for example every '10 minutes'",
    },
    "--values": {"nargs": "+", "help": "the accepted values (default: any but null)"},
    "--max-distance": {"type": float, "metavar": "MILES"},
    "--max-minutes": {"type": float, "metavar": "MINUTES"},
    "--max-cost-per-mile": {"type": float, "metavar": "DOLLARS"},
    "--save": {"metavar": "FOLDER", "help": "write the whole result to a new folder"},
    "--format": {
        "choices": list(FORMAT_OPTIONS),
        "default": "parquet",
        "help": "of the saved files",
    },
    "--show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "rows to print otherwise",
    },
    "--conf": {
        "type": spark_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a setting for the Spark session; may be repeated",
    },
    "mart": {"choices": list(MART_CHECKS)},
    "column": {"help": "name of the column"},
    "type": {"help": "a Spark SQL type, such as double"},
    "statement": {"help": "a Spark SQL statement"},
}
WAREHOUSE_OPTIONS = ("--warehouse", "--database")
RESULT_OPTIONS = ("--save", "--format", "--show")


class Invocation:
    """Execution context for a command: its parsed ``args`` and the locations they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def location(self, option: str) -> Location | None:
        """Return the file or directory given by an option, or None if the option is unset."""
        uri = getattr(self.args, option, None)
        return Location(self.spark, uri) if uri else None

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse. It must exist, so that a mistyped path is not treated as empty."""
        root = self.location("warehouse")
        if not root.exists():
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return Warehouse(root, self.args.database)

    def open_or_start_warehouse(self) -> Warehouse:
        """Get or create the warehouse, for commands that may be the first to write to it."""
        self.location("warehouse").make_folder()
        return self.warehouse

    @property
    def landing(self) -> Location | None:
        """The landing directory, if set. It must exist, so that a mistyped path is not treated as empty."""
        landing_dir = self.location("input")
        if landing_dir and not landing_dir.exists():
            raise FileNotFoundError(f"there is no landing folder at {landing_dir}")
        return landing_dir

    def zone_csv(self, option: str) -> Location:
        """Validate and return the lookup CSV location. A file with no valid rows would erase all zone names."""
        csv_path = self.location(option)
        if get_valid_zones(read_zone_csv(csv_path)).isEmpty():
            raise ValueError(f"{csv_path} has no valid line")
        return csv_path

    @property
    def selection(self) -> Selection:
        return Selection(
            self.warehouse, self.args.months, self.landing, self.location("csv")
        )

    def deliver(self, result_df: DataFrame) -> None:
        """Write the full result if ``--save`` is set, otherwise print its first rows."""
        if self.args.save:
            result_df.write.save(
                self.args.save, self.args.format, **FORMAT_OPTIONS[self.args.format]
            )
        else:
            result_df.show(self.args.show, truncate=False)

    def run_stream(self, writer: DataStreamWriter) -> None:
        """Run a stream indefinitely with ``--every``, otherwise until all available data is processed."""
        if self.args.every:
            writer.trigger(processingTime=self.args.every).start().awaitTermination()
        else:
            run_available_now(writer)


Command = Callable[[Invocation], bool | None]
"""A command handler. Returns False if a data quality check fails."""


def add_command(
    subparsers: Any,
    name: str,
    command: Command,
    *options: str,
    about: Callable | None = None,
) -> argparse.ArgumentParser:
    """Register a subcommand, using the docstring of ``about`` (default: ``command``) as its help."""
    parser = add_subparser(subparsers, name, about or command)
    parser.set_defaults(command=command)
    for option in (*options, "--conf"):
        parser.add_argument(option, **OPTIONS[option])
    return parser


def add_subparser(
    subparsers: Any, name: str, about: Callable
) -> argparse.ArgumentParser:
    """Add a subparser with no arguments, using the docstring of ``about`` as its help."""
    description = inspect.getdoc(about).replace("``", "")
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
