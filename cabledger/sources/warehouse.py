"""The warehouse: a root directory and catalog database containing the trips table and marts."""

from __future__ import annotations

import atexit
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import cached_property
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cabledger import schema
from cabledger.dictionary import build_view_columns_ddl
from cabledger.operators.cleaning import Rules
from cabledger.operators.marts import stage_trips_sql
from cabledger.sources.check_book import CheckResultCache
from cabledger.sources.files import Location
from cabledger.sources.ledger import LoadLedger
from cabledger.sources.partitions import PARTITION_START, Months, trip_month_filter
from cabledger.sources.run_log import RunLog
from cabledger.sources.scratch import create_scratch_folder
from cabledger.sources.tables import BucketedTable, MonthlyTable, Table

TRIPS_TABLE = "yellow_trips"
ZONES_TABLE = "taxi_zone_lookup"
STAGING_VIEW = "stg_yellow_trips"
FACTS_TABLE = "fct_trips"
FACTS_BY_MONTH = "fct_trips_by_month"
SUMMARY_TABLE = "agg_trips_monthly"

# The current database is session state shared across threads.
_CURRENT_DATABASE_LOCK = Lock()

_scratch_databases: list[str] = []


@atexit.register
def drop_scratch_warehouses() -> None:
    """Drop this application's scratch databases and delete their directories.

    Runs at interpreter exit. Call it explicitly before stopping a session that uses a metastore.
    """
    spark = SparkSession.getActiveSession() if _scratch_databases else None
    while spark and _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")


class Warehouse:
    """Tables stored under ``root`` and registered in the Spark catalog under ``database``.

    All state is stored under ``root`` and tables are registered lazily, so no metastore is
    required.
    """

    def __init__(self, root: Location, database: str = "taxi"):
        self.spark = root.spark
        self.root = root
        self.database = schema.quote_identifier(database)
        self.cleaned = root / "cleaned"
        self.ledger = LoadLedger(root / "loaded_months.json")
        self.check_book = CheckResultCache(root / "checked_months.json")
        self.run_log = RunLog(self._name("run_log"), root / "run_log")
        self._rules_note = root / "rules.json"
        self.rules = Rules(**self._rules_note.read_note())
        self._staging_view = self._name(STAGING_VIEW)
        self._open_database()

    def _open_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :root",
                args={"root": str(self.root)},
            )
            return
        # Reject a database at a different location, or jobs would write to another warehouse.
        existing_uri = self.spark.catalog.getDatabase(self.database).locationUri
        existing_root = Location(self.spark, unquote(existing_uri))
        if str(existing_root) != str(self.root):
            raise ValueError(
                f"the database {self.database} already stands for {existing_root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that is dropped on application exit."""
        scratch_dir = create_scratch_folder(spark)
        warehouse = cls(scratch_dir, scratch_dir.name)
        _scratch_databases.append(warehouse.database)
        return warehouse

    @cached_property
    def trips(self) -> MonthlyTable:
        """Cleaned trips for all loaded months."""
        return self._checked_table(
            TRIPS_TABLE, TRIPS_TABLE, schema.TRIPS_SCHEMA, "pickup_datetime"
        )

    @cached_property
    def zones(self) -> Table:
        """Lookup table mapping location IDs to boroughs and zone names."""
        return self.table(ZONES_TABLE, schema.ZONES_SCHEMA)

    @cached_property
    def facts(self) -> MonthlyTable:
        """Fact table with one row per plausible trip, with labels, zone names and tip percentage.

        SQL queries use a view that derives ``trip_month`` from the partition columns, so filters
        on ``trip_month`` benefit from partition pruning.
        """
        table = self._checked_table(
            FACTS_BY_MONTH, FACTS_TABLE, schema.FACTS_SCHEMA, "pickup_datetime"
        )
        trip_month_expr = f"{PARTITION_START} AS trip_month"
        select_exprs = (
            trip_month_expr if name == "trip_month" else name
            for name in schema.FACTS_SCHEMA
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._name(FACTS_TABLE)} ({build_view_columns_ddl(schema.FACTS_SCHEMA)})"
            f" AS SELECT {', '.join(select_exprs)} FROM {table.name}"
        )
        return table

    @cached_property
    def summary(self) -> MonthlyTable:
        """Ten measures aggregated by month, vendor, payment type and pickup borough."""
        return self._checked_table(
            SUMMARY_TABLE, SUMMARY_TABLE, schema.SUMMARY_SCHEMA, "trip_month"
        )

    @cached_property
    def quarantine(self) -> MonthlyTable:
        """Landed rows excluded from the marts, partitioned by source file month."""
        return self.monthly_table(
            "quarantined_trips", schema.QUARANTINE_SCHEMA, "file_month"
        )

    @cached_property
    def check_results(self) -> Table:
        """Results of the latest data quality checks."""
        return self.table("check_results", schema.CHECK_RESULTS_SCHEMA)

    @cached_property
    def check_history(self) -> MonthlyTable:
        """Data quality check results from each month's latest run."""
        return self.monthly_table(
            "check_history", schema.CHECK_HISTORY_SCHEMA, "run_month"
        )

    @cached_property
    def zone_history(self) -> MonthlyTable:
        """Every version of each zone with its validity period (SCD Type 2)."""
        return self.monthly_table(
            "zone_history", schema.ZONE_HISTORY_SCHEMA, "valid_from"
        )

    def _checked_table(
        self, name: str, dir_name: str, table_schema: schema.Schema, month_column: str
    ) -> MonthlyTable:
        invalidate_checks = self.check_book.forget
        return MonthlyTable(
            self._name(name),
            self.root / dir_name,
            table_schema,
            month_column,
            invalidate_checks,
        )

    def _name(self, table_name: str) -> str:
        return f"{self.database}.{table_name}"

    def table(self, name: str, table_schema: schema.Schema) -> Table:
        """Get or create a small unpartitioned table in this warehouse."""
        return Table(self._name(name), self.root / name, table_schema)

    def monthly_table(
        self, name: str, table_schema: schema.Schema, month_column: str
    ) -> MonthlyTable:
        """Get or create a table partitioned by the month of ``month_column``."""
        return MonthlyTable(
            self._name(name), self.root / name, table_schema, month_column
        )

    def bucketed_table(
        self,
        name: str,
        table_schema: schema.Schema,
        month_column: str,
        keys: Sequence[str],
    ) -> BucketedTable:
        """Get or create a :meth:`monthly_table` that is also bucketed by ``keys``."""
        return BucketedTable(
            self._name(name), self.root / name, table_schema, month_column, keys
        )

    def publish_staging(self) -> DataFrame:
        """Create or replace the non-materialized staging view and read it from the catalog."""
        query = stage_trips_sql(
            self.trips.name, self.zones.name, PARTITION_START, self.rules
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._staging_view} AS {query}")
        return self.spark.table(self._staging_view)

    def staging(self, months: Months | None = None) -> DataFrame:
        """Read the given months (default: all) from the staging view, creating it if missing."""
        view_exists = self.spark.catalog.tableExists(self._staging_view)
        df = (
            self.spark.table(self._staging_view)
            if view_exists
            else self.publish_staging()
        )
        return df if months is None else df.filter(trip_month_filter(months))

    def change_rules(self, **thresholds: float) -> None:
        """Update cleaning thresholds for future loads and builds. Existing rows are unchanged."""
        self.rules = replace(self.rules, **thresholds)
        self.check_book.forget(None)
        self._rules_note.write_note(asdict(self.rules))

    def sql(self, statement: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run ad hoc Spark SQL, resolving unqualified table and view names in this warehouse."""
        self.staging()
        self.run_log.read()
        history_tables = self.check_history, self.zone_history
        for table in (
            self.facts,
            self.summary,
            self.quarantine,
            self.check_results,
            *history_tables,
        ):
            self.spark.catalog.refreshTable(table.name)
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(statement, args=dict(args or {}))
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)
