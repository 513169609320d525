"""Batch jobs exposed as self-contained queries.

Each query sets up a scratch warehouse from an archive, runs its job there and returns the stored
output. This lets any job run on the full history without modifying an existing warehouse.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.cleaning import clean_trips
from cabledger.operators.marts import fact_trips, monthly_summary, stage_trips
from cabledger.plans import stock
from cabledger.plans.ingest import (
    ingest_pending_files,
    ingest_new_revisions,
    get_valid_revisions,
    unload_month,
)
from cabledger.plans.load import load_months
from cabledger.plans.publish import build_marts
from cabledger.plans.rejects import merge_out_of_month_trips, quarantine_files
from cabledger.plans.runs import rebuild, run_month
from cabledger.plans.staleness import rebuild_stale_months
from cabledger.plans.transform import transform_files
from cabledger.plans.zone_history import merge_zone_history, trips_by_version
from cabledger.plans.zones import restate_zones, seed_zones
from cabledger.schema import SUMMARY_KEYS, to_ddl
from cabledger.session import run_concurrently
from cabledger.sources.archive import Archive, file_months
from cabledger.sources.cleaned import write_cleaned_history
from cabledger.sources.files import Location
from cabledger.sources.landing import LandedFile, land_files, list_landed_files
from cabledger.sources.partitions import (
    PARTITION_SCHEMA,
    partition_filter,
    with_partition_columns,
)
from cabledger.sources.scratch import create_scratch_folder
from cabledger.sources.warehouse import Warehouse
from cabledger.sources.zone_csv import deduplicate_zones, parse_zone_lines

# Counts the loaded rows per borough that reach each downstream layer, using all five relations.
ROWS_PER_LAYER_SQL = """
    SELECT pu_borough,
           sum(IF(layer = 'trips', n, 0)) AS table_rows,
           sum(IF(layer = 'staging', n, 0)) AS staged_rows,
           sum(IF(layer = 'facts', n, 0)) AS fact_rows,
           sum(IF(layer = 'summary', n, 0)) AS summarised_trips
    FROM (
        SELECT borough AS pu_borough, 'trips' AS layer, 1 AS n
        FROM yellow_trips LEFT JOIN taxi_zone_lookup ON pu_location_id = location_id
        UNION ALL SELECT pu_borough, 'staging', 1 FROM stg_yellow_trips
        UNION ALL SELECT pu_borough, 'facts', 1 FROM fct_trips
        UNION ALL SELECT pu_borough, 'summary', trip_count FROM agg_trips_monthly
    )
    GROUP BY pu_borough
"""


def scratch_warehouse(trips: DataFrame, zones: DataFrame | None = None) -> Warehouse:
    """Create a scratch warehouse seeded with the given trips and optional zone lookup."""
    warehouse = Warehouse.scratch(trips.sparkSession)
    writes = [lambda: warehouse.trips.append(trips)]
    if zones is not None:
        writes.append(lambda: warehouse.zones.overwrite(zones))
    run_concurrently(warehouse.spark, *writes)
    return warehouse


@contextmanager
def warehouse_and_landing(
    trips: DataFrame, delivered: DataFrame, zones: DataFrame | None = None
) -> Iterator[tuple[Warehouse, Location]]:
    """Yield a :func:`scratch_warehouse` and a temporary landing folder of ``delivered`` files."""
    with create_scratch_folder(trips.sparkSession) as landing:
        warehouse, _ = run_concurrently(
            trips.sparkSession,
            partial(scratch_warehouse, trips, zones),
            partial(land_files, delivered, landing),
        )
        yield warehouse, landing


def _transform_archived_files(delivered: DataFrame, cleaned: Location) -> list[Month]:
    with create_scratch_folder(cleaned.spark) as landing:
        reports = transform_files(landing, cleaned, land_files(delivered, landing))
    return [report.month for report in reports]


def _transform_and_read(archive: Archive, table: str) -> DataFrame:
    cleaned_dir = create_scratch_folder(archive.spark)
    _transform_archived_files(archive.table(table), cleaned_dir)
    # Use an explicit schema so that an archive with no files yields an empty DataFrame.
    schema = dict(clean_trips(archive.landed(table)).drop("file_month").dtypes)
    return archive.spark.read.schema(to_ddl({**schema, **PARTITION_SCHEMA})).parquet(
        str(cleaned_dir)
    )


def _prepare_load(archive: Archive, cleaned: Location) -> tuple[Warehouse, list[Month]]:
    """Write the cleaned folders; return a warehouse seeded with prior loads and months to load."""
    warehouse, months, _ = run_concurrently(
        archive.spark,
        partial(scratch_warehouse, archive.table("loaded_trips")),
        partial(file_months, archive.table("raw_trips")),
        partial(write_cleaned_history, archive.clean().drop("file_month"), cleaned),
    )
    return warehouse, months


def transform_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each monthly file and write it to its year/month partition folder."""
    return _transform_and_read(Archive(spark, data_dir), "raw_trips")


def transform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean files with schema drift, preserving their data types and unknown columns."""
    return _transform_and_read(Archive(spark, data_dir), "drifted_trips")


def load_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each cleaned month into the existing trips table, overwriting its partition."""
    with create_scratch_folder(spark) as folder:
        warehouse, months = _prepare_load(Archive(spark, data_dir), folder / "cleaned")
        load_months(warehouse.trips, folder / "cleaned", months)
    return warehouse.trips.read()


def append_months(
    spark: SparkSession, data_dir: str, again: Sequence[str] = ("2024-01",)
) -> DataFrame:
    """Append every cleaned month to the trips table, then re-append the months in ``again``."""
    with create_scratch_folder(spark) as folder:
        warehouse, months = _prepare_load(Archive(spark, data_dir), folder / "cleaned")
        for batch_months in (months, [Month.parse(month) for month in again]):
            load_months(warehouse.trips, folder / "cleaned", batch_months, append=True)
    return stock.summarize_trips_by_month(warehouse)


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned files with schema drift into an empty trips table, matching columns by name."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    months = _transform_archived_files(
        archive.table("drifted_trips"), warehouse.cleaned
    )
    load_months(warehouse.trips, warehouse.cleaned, months)
    return warehouse.trips.read()


def delete_month(
    spark: SparkSession, data_dir: str, month: str = "2023-12"
) -> DataFrame:
    """Delete one pickup month from the existing trips table."""
    warehouse = scratch_warehouse(Archive(spark, data_dir).table("loaded_trips"))
    unload_month(warehouse, Month.parse(month))
    return warehouse.trips.read()


def seed_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup's CSV file as a typed table."""
    warehouse = Warehouse.scratch(spark)
    seed_zones(warehouse, Archive(spark, data_dir).unpack_zone_csv(warehouse.root))
    return warehouse.zones.read()


def publish_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid trips, enriched with labels and zone names, as a view over the trips table."""
    archive = Archive(spark, data_dir)
    return scratch_warehouse(archive.clean(), archive.zones()).publish_staging()


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table: one row per valid trip, with labels, zones and tip percentage."""
    archive = Archive(spark, data_dir)
    table = Warehouse.scratch(spark).facts
    table.overwrite(fact_trips(stage_trips(archive.clean(), archive.zones())))
    return table.read()


def build_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary table: ten measures by month, vendor, payment type and borough."""
    archive = Archive(spark, data_dir)
    table = Warehouse.scratch(spark).summary
    table.overwrite(monthly_summary(archive.trips(), archive.zones()))
    return table.read().orderBy(*map(F.asc_nulls_last, SUMMARY_KEYS))


def rebuild_and_check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts from the existing trips table and run the built-in checks."""
    archive = Archive(spark, data_dir)
    warehouse = scratch_warehouse(archive.table("loaded_trips"))
    rebuild(warehouse, archive.zones())
    return warehouse.check_results.read()


def refresh_month(
    spark: SparkSession, data_dir: str, day: str = "2024-06-01"
) -> DataFrame:
    """Run the monthly pipeline for one date and return the summary's trip counts and revenue."""
    archive = Archive(spark, data_dir)
    run_date = date.fromisoformat(day)
    with create_scratch_folder(spark) as landing:
        warehouse, _ = run_concurrently(
            spark,
            partial(scratch_warehouse, archive.table("loaded_trips")),
            partial(archive.unpack_month, Month.of(run_date), landing),
        )
        run_month(warehouse, landing, run_date, archive.zones())
    return warehouse.summary.read().select(*SUMMARY_KEYS, "trip_count", "total_revenue")


def track_checks_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline for each file in order and return the check history of all runs."""
    archive = Archive(spark, data_dir)
    existing_df = archive.table("loaded_trips")
    raw_df = archive.table("raw_trips")
    with warehouse_and_landing(existing_df, raw_df, archive.zones()) as (
        warehouse,
        landing,
    ):
        build_marts(warehouse)
        for month in sorted(file.month for file in list_landed_files(landing)):
            run_month(warehouse, landing, month.start, incremental=True)
    return warehouse.check_history.read()


def adhoc_sql_over_marts(
    spark: SparkSession, data_dir: str, statement: str = ROWS_PER_LAYER_SQL
) -> DataFrame:
    """Build the warehouse and run a SQL statement against its tables and staging view."""
    archive = Archive(spark, data_dir)
    warehouse = scratch_warehouse(archive.clean(), archive.zones())
    build_marts(warehouse)
    return warehouse.sql(statement)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every landed row excluded from the marts, with the first rule it violates."""
    landed_df = Archive(spark, data_dir).landed()
    warehouse = Warehouse.scratch(spark)
    quarantine_files(warehouse, landed_df, file_months(landed_df))
    return warehouse.quarantine.read()


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid trips that arrived in another month's file, skipping those already loaded."""
    landed_df = Archive(spark, data_dir).landed()
    return merge_out_of_month_trips(
        scratch_warehouse(clean_trips(landed_df)), landed_df, file_months(landed_df)
    )


def apply_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each reissued month of the trips table with its latest revision."""
    archive = Archive(spark, data_dir)
    reissued_df = archive.table("reissued_trips")
    with warehouse_and_landing(archive.clean(), reissued_df) as (warehouse, landing):
        ingest_new_revisions(warehouse, landing)
    return warehouse.trips.read()


def apply_sound_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only revisions that pass validation, so a bad file cannot overwrite a partition."""
    archive = Archive(spark, data_dir)
    with warehouse_and_landing(archive.clean(), archive.later_editions()) as (
        warehouse,
        landing,
    ):
        warehouse.ledger.record(
            map(LandedFile, file_months(archive.landed())), finished=True
        )
        ingest_pending_files(
            warehouse, landing, get_valid_revisions(archive.editions(), warehouse.rules)
        )
    return stock.editions_stock(warehouse)


def refresh_changed_summary_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reissued files and rebuild only the affected fact and summary partitions."""
    archive = Archive(spark, data_dir)
    reissued_df = archive.table("reissued_trips")
    with warehouse_and_landing(archive.clean(), reissued_df, archive.zones()) as (
        warehouse,
        landing,
    ):
        build_marts(warehouse)
        changed_months = ingest_new_revisions(warehouse, landing)
    build_marts(warehouse, changed_months)
    return warehouse.summary.read_partitions().select(
        *SUMMARY_KEYS,
        "trip_count",
        "total_revenue",
        partition_filter(changed_months).alias("rebuilt")
    )


def rebuild_stale_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips without refreshing the marts, then find stale months by checksum and rebuild."""
    archive = Archive(spark, data_dir)
    warehouse = scratch_warehouse(archive.table("loaded_trips"), archive.zones())
    build_marts(warehouse)
    warehouse.trips.replace_months(archive.clean(), file_months(archive.landed()))
    is_rebuilt = partition_filter(rebuild_stale_months(warehouse))
    monthly_stats_df = with_partition_columns(
        stock.marts_stock(warehouse), "trip_month"
    )
    return monthly_stats_df.withColumn("rebuilt", is_rebuilt).drop(*PARTITION_SCHEMA)


def restate_for_zone_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts with the revised zone lookup and report the changes in borough metrics."""
    archive = Archive(spark, data_dir)
    warehouse, csv_path = run_concurrently(
        spark,
        partial(scratch_warehouse, archive.clean(), archive.zones()),
        partial(archive.unpack_zone_csv, create_scratch_folder(spark)),
    )
    return restate_zones(warehouse, csv_path)


def keep_zone_history(
    spark: SparkSession, data_dir: str, revised_from: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Record both zone lookup revisions and attribute trips to the versions valid at trip time."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_zone_history(warehouse, archive.zones(), valid_from=None)
    revised_zones_df = deduplicate_zones(
        parse_zone_lines(archive.table("zone_csv_lines"))
    )
    merge_zone_history(warehouse, revised_zones_df, revised_from)
    return trips_by_version(archive.trips(), warehouse.zone_history.read())


def evolve_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``district_fee`` to the trips schema, load drifted files and total charges by month."""
    archive = Archive(spark, data_dir)
    drifted_df = archive.table("drifted_trips")
    with warehouse_and_landing(archive.clean(), drifted_df) as (warehouse, landing):
        warehouse.trips.add_column("district_fee", "double")
        ingest_new_revisions(warehouse, landing)
    charge_columns = {
        "congestion_total": "congestion_surcharge",
        "district_total": "district_fee",
    }
    return stock.summarize_charges_by_month(warehouse, charge_columns)
