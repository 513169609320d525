"""CLI commands for loading and maintaining a warehouse."""

import logging
from dataclasses import fields
from typing import Any

from cabledger.cli.invocation import (
    RESULT_OPTIONS,
    WAREHOUSE_OPTIONS,
    Invocation,
    add_command,
)
from cabledger.operators.checks import AcceptedValues, NotNull
from cabledger.operators.cleaning import Rules
from cabledger.plans import checking, compaction, runs
from cabledger.plans.ingest import load_cleaned, unload_month
from cabledger.plans.load import audit_folders, load_months
from cabledger.plans.publish import build_marts
from cabledger.plans.rejects import merge_out_of_month_trips, quarantine_files
from cabledger.plans.staleness import rebuild_stale_months
from cabledger.plans.transform import transform_file
from cabledger.plans.zone_history import merge_zone_history
from cabledger.plans.zones import restate_zones, seed_zones
from cabledger.sources.landing import LandedFile, read_landed_files
from cabledger.sources.zone_csv import deduplicate_zones, read_zone_csv, get_valid_zones
from cabledger.streaming.arrivals import watch_landing
from cabledger.streaming.feeds import FEED_JOBS
from cabledger.streaming.runner import read_feed

log = logging.getLogger(__name__)


def add_commands(subparsers: Any) -> None:
    """Register the load and maintenance subcommands."""
    file_options = ("--year-month", "--revision")
    add_command(
        subparsers,
        "transform",
        transform,
        "--input",
        "--output",
        *file_options,
        "--max-distance",
    )
    warehouse_commands = {
        load: (*file_options, "--cleaned", "--append"),
        seed: ("--csv",),
        build: ("--months", "--stale"),
        check: ("--months",),
        add_check: ("mart", "column", "--values"),
        drop_checks: ("mart", "column"),
        refresh: ("--input", "--date", "--zones", "--incremental"),
        backfill: ("--input", "--first", "--last", "--screen"),
        watch: ("--input", "--every"),
        audit_load: ("--first", "--last", "--cleaned", *RESULT_OPTIONS),
        quarantine: ("--input", "--months"),
        merge_late: ("--input", *RESULT_OPTIONS),
        restate: ("--csv", *RESULT_OPTIONS),
        record_zones: ("--csv", "--valid-from"),
        delete: ("--year-month",),
        add_column: ("column", "type"),
        compact: (),
        rules: ("--max-distance", "--max-minutes", "--max-cost-per-mile"),
    }
    for command, options in warehouse_commands.items():
        add_command(
            subparsers,
            command.__name__.replace("_", "-"),
            command,
            *WAREHOUSE_OPTIONS,
            *options,
        )
    parser = add_command(
        subparsers,
        "stream",
        stream,
        *WAREHOUSE_OPTIONS,
        "--feed",
        "--every",
        *RESULT_OPTIONS,
    )
    parser.add_argument("job", choices=list(FEED_JOBS))


def transform(call: Invocation) -> None:
    """Clean one landed file and write it to its monthly partition."""
    file = LandedFile(call.args.year_month, call.args.revision)
    transform_file(
        call.landing, call.location("output"), file, Rules(**_get_limit_overrides(call))
    )


def load(call: Invocation) -> None:
    """Load one cleaned month into the trips table, overwriting that month by default."""
    args = call.args
    warehouse = call.open_or_start_warehouse()
    cleaned_dir = call.location("cleaned") or warehouse.cleaned
    if not (cleaned_dir / args.year_month.folder).exists():
        raise FileNotFoundError(
            f"{args.year_month} has not been transformed into {cleaned_dir}"
        )
    if args.append:
        load_months(warehouse.trips, cleaned_dir, [args.year_month], append=True)
    else:
        load_cleaned(warehouse, cleaned_dir, LandedFile(args.year_month, args.revision))


def seed(call: Invocation) -> None:
    """Overwrite the zone lookup table from a CSV file."""
    seed_zones(call.open_or_start_warehouse(), call.zone_csv("csv"))


def build(call: Invocation) -> None:
    """Rebuild the staging view, fact table and summary table."""
    if call.args.stale and call.args.months:
        raise ValueError("give either --stale or --months")
    if call.args.stale:
        rebuild_stale_months(call.warehouse)
    else:
        build_marts(call.warehouse, call.args.months)


def check(call: Invocation) -> bool:
    """Run the data quality checks. Unselected months reuse their last results unless stale."""
    return checking.check_marts(call.warehouse, call.args.months).passed


def add_check(call: Invocation) -> None:
    """Register a not-null or accepted-values check on a column for future runs."""
    column = call.args.column
    values = call.args.values
    new_check = AcceptedValues(column, tuple(values)) if values else NotNull(column)
    checking.add_check(call.warehouse, call.args.mart, new_check)


def drop_checks(call: Invocation) -> None:
    """Remove the user-defined checks on a column."""
    checking.drop_checks(call.warehouse, call.args.mart, call.args.column)


def refresh(call: Invocation) -> bool:
    """Run the full monthly pipeline for a date: transform, load, build and check."""
    args = call.args
    warehouse = call.open_or_start_warehouse()
    zones = (
        get_valid_zones(read_zone_csv(call.zone_csv("zones"))) if args.zones else None
    )
    return runs.run_month(
        warehouse, call.landing, args.date, zones, args.incremental
    ).passed


def backfill(call: Invocation) -> bool:
    """Backfill a range of months, skipping completed ones, then build and check the marts."""
    args = call.args
    warehouse = call.open_or_start_warehouse()
    return runs.backfill(
        warehouse, call.landing, args.first, args.last, screen=args.screen
    ).passed


def watch(call: Invocation) -> bool:
    """Refresh each month for which a file has arrived since the last run."""
    warehouse = call.open_or_start_warehouse()
    call.run_stream(watch_landing(warehouse, call.landing))
    return warehouse.check_results.read().filter("NOT passed").isEmpty()


def stream(call: Invocation) -> None:
    """Update a streaming table from a trip feed and output the result."""
    job = FEED_JOBS[call.args.job]
    warehouse = call.open_or_start_warehouse()
    call.run_stream(job.track(warehouse, read_feed(call.location("feed"))))
    call.deliver(job.result(warehouse))


def audit_load(call: Invocation) -> None:
    """Count the rows and files ready to load in the cleaned partitions for a range of months."""
    cleaned_dir = call.location("cleaned") or call.warehouse.cleaned
    call.deliver(audit_folders(cleaned_dir, call.args.first.through(call.args.last)))


def quarantine(call: Invocation) -> None:
    """Quarantine rows from loaded files that are excluded from the marts, with the rejection reason."""
    loaded_files = call.warehouse.ledger.loaded()
    files = [
        file
        for file in loaded_files
        if not call.args.months or file.month in call.args.months
    ]
    landed_df = read_landed_files(call.landing, files)
    quarantine_files(call.warehouse, landed_df, [file.month for file in files])


def merge_late(call: Invocation) -> None:
    """Merge valid out-of-month trips from loaded files into their pickup month, if it is loaded."""
    files = call.warehouse.ledger.loaded()
    landed_df = read_landed_files(call.landing, files)
    call.deliver(
        merge_out_of_month_trips(
            call.warehouse, landed_df, [file.month for file in files]
        )
    )


def restate(call: Invocation) -> None:
    """Apply a new zone lookup, rebuild all marts and report the changes in borough metrics."""
    call.deliver(restate_zones(call.warehouse, call.zone_csv("csv")))


def record_zones(call: Invocation) -> None:
    """Merge a zone lookup snapshot into the zone history without restating the marts."""
    snapshot_df = deduplicate_zones(read_zone_csv(call.zone_csv("csv")))
    merge_zone_history(
        call.open_or_start_warehouse(), snapshot_df, call.args.valid_from
    )


def delete(call: Invocation) -> None:
    """Delete one pickup month from the trips table."""
    unload_month(call.warehouse, call.args.year_month)


def add_column(call: Invocation) -> None:
    """Add a column to the trips table schema so that future loads retain it."""
    call.warehouse.trips.add_column(call.args.column, call.args.type)


def compact(call: Invocation) -> None:
    """Compact small files in the trips table."""
    compaction.compact(call.warehouse.trips)


def rules(call: Invocation) -> None:
    """Apply any given threshold changes, then show the warehouse's cleaning rules."""
    if overrides := _get_limit_overrides(call):
        call.warehouse.change_rules(**overrides)
    log.info("%s", call.warehouse.rules)


def _get_limit_overrides(call: Invocation) -> dict[str, float]:
    limits = {
        field.name: getattr(call.args, field.name, None) for field in fields(Rules)
    }
    return {name: value for name, value in limits.items() if value is not None}
