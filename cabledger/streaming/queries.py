"""Query entry points for the streaming jobs.

Each query replays an archive into a scratch warehouse, restarting the stream between input
batches, and returns the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.plans.stock import editions_stock, marts_stock
from cabledger.session import map_concurrently
from cabledger.sources.archive import Archive
from cabledger.sources.landing import land_files
from cabledger.sources.scratch import create_scratch_folder
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.arrivals import watch_landing
from cabledger.streaming.feeds import FEED_JOBS
from cabledger.streaming.replay import in_order, replay_files, replay_rows


def _replay_archive(archive: Archive, job: str) -> DataFrame:
    return replay_rows(
        Warehouse.scratch(archive.spark), archive.table("raw_trips"), FEED_JOBS[job]
    )


def stream_ingest_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each monthly file once on arrival, handling schema drift, and update the marts."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.overwrite(archive.zones())
    with create_scratch_folder(spark) as staging_dir:
        staged_months = [
            str(file.month)
            for file in land_files(archive.table("raw_trips"), staging_dir)
        ]
        land_files(
            archive.table("drifted_trips").filter(
                ~F.col("file_month").isin(staged_months)
            ),
            staging_dir,
        )
        file_batches = [*in_order(staging_dir.names(), 2), []]
        replay_files(staging_dir, file_batches, partial(watch_landing, warehouse))
    return marts_stock(warehouse)


def stream_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each month's latest revision in the trips table, even if files arrive out of order."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with create_scratch_folder(spark) as staging_dir:
        source_dfs = [archive.table("raw_trips"), archive.table("reissued_trips")]
        map_concurrently(spark, partial(land_files, landing=staging_dir), source_dfs)
        interleaved_batches = [staging_dir.names()[offset::3] for offset in range(3)]
        replay_files(
            staging_dir,
            interleaved_batches,
            partial(watch_landing, warehouse, marts=False),
        )
    return editions_stock(warehouse)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly summary's counts, revenue and average fare."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.overwrite(archive.zones())
    return replay_rows(
        warehouse, archive.table("raw_trips"), FEED_JOBS["monthly_summary"]
    )


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each vendor's reject rate during cleaning and flag months where it is too high."""
    return _replay_archive(Archive(spark, data_dir), "reject_rate_alerts")


def stream_vendor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how far each vendor's latest trip lags other vendors' to detect stale feeds."""
    return _replay_archive(Archive(spark, data_dir), "vendor_freshness")


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each zone's pickups and revenue in sliding one-hour windows."""
    return _replay_archive(Archive(spark, data_dir), "zone_demand_windows")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming pickups to find each zone's periods of continuous demand."""
    return _replay_archive(Archive(spark, data_dir), "zone_busy_spells")


def stream_drop_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips repeated within a file or resent in the next file."""
    return _replay_archive(Archive(spark, data_dir), "drop_resent_trips")
