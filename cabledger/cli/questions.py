"""CLI commands for analytics: reports, ad hoc SQL, models and predefined queries."""

import argparse
import inspect
from datetime import datetime
from typing import Any

from cabledger.analyses import ANALYSES
from cabledger.cli.invocation import (
    RESULT_OPTIONS,
    WAREHOUSE_OPTIONS,
    Invocation,
    add_command,
    add_subparser,
)
from cabledger.models import store
from cabledger.months import Month
from cabledger.ready_made import QUERIES
from cabledger.sources.selection import LANDED_PARTS

# Option value parsers, keyed by the setting's type annotation.
PARSERS = {int: int, float: float, Month: Month.parse, datetime: datetime.fromisoformat}


def add_commands(subparsers: Any) -> None:
    """Register the analytics subcommands."""
    report_parser = add_subparser(subparsers, "report", report)
    _add_report_commands(
        report_parser.add_subparsers(required=True, dest="name", metavar="REPORT")
    )
    add_command(
        subparsers, "sql", sql, "statement", *WAREHOUSE_OPTIONS, *RESULT_OPTIONS
    )
    for command, options in ((train, ()), (predict, RESULT_OPTIONS)):
        parser = add_command(
            subparsers,
            command.__name__,
            command,
            *WAREHOUSE_OPTIONS,
            "--months",
            *options,
        )
        parser.add_argument("model", choices=list(store.MODELS))
    query_parser = add_subparser(subparsers, "query", query)
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="name", metavar="QUERY"
    )
    for name, query_fn in QUERIES.items():
        add_command(
            query_subparsers, name, query, "--archive", *RESULT_OPTIONS, about=query_fn
        )


def _add_report_commands(subparsers: Any) -> None:
    """Register one subcommand per report, with options for its input paths and settings."""
    for name, analysis in ANALYSES.items():
        options = [*WAREHOUSE_OPTIONS, "--months", *RESULT_OPTIONS]
        if LANDED_PARTS.intersection(analysis.inputs):
            options.append("--input")
        if "revised_zones" in analysis.inputs:
            options.append("--csv")
        parser = add_command(subparsers, name, report, *options, about=analysis.compute)
        for setting in analysis.settings:
            _add_setting_option(parser, setting)


def _add_setting_option(
    parser: argparse.ArgumentParser, setting: inspect.Parameter
) -> None:
    flag = f"--{setting.name.replace('_', '-')}"
    parse = PARSERS[setting.annotation]
    if setting.default is setting.empty:
        parser.add_argument(flag, type=parse, required=True)
    else:
        parser.add_argument(
            flag, type=parse, default=setting.default, help="default: %(default)s"
        )


def report(call: Invocation) -> None:
    """Run a report, an audit or an analysis on the warehouse."""
    analysis = ANALYSES[call.args.name]
    settings = {
        setting.name: getattr(call.args, setting.name) for setting in analysis.settings
    }
    call.deliver(analysis.run(call.selection, **settings))


def sql(call: Invocation) -> None:
    """Run a Spark SQL statement against the tables, the staging view and the run log."""
    call.deliver(call.warehouse.sql(call.args.statement))


def train(call: Invocation) -> None:
    """Train a model on the selected months and save it to the warehouse."""
    store.train_model(call.args.model, call.selection)


def predict(call: Invocation) -> None:
    """Apply a trained model to the selected months."""
    call.deliver(store.predict(call.args.model, call.selection))


def query(call: Invocation) -> None:
    """Run a predefined query on an archive. No warehouse is needed."""
    call.deliver(QUERIES[call.args.name](call.spark, call.args.archive))
