"""Predefined data quality queries over an archive."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.labelling import BOTH_ENDS
from cabledger.quality import (
    accounts,
    anomalies,
    editions,
    landed_files,
    lookup,
    outages,
    surcharges,
)
from cabledger.sources.archive import Archive


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, kept and removed by cleaning, per file."""
    return landed_files.cleaning_counts(Archive(spark, data_dir).landed())


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows each rule rejects, and the rows and revenue rejected by that rule alone."""
    return landed_files.rule_impact(Archive(spark, data_dir).landed())


def landing_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every column of every landed file for nulls."""
    return landed_files.null_checks(Archive(spark, data_dir).landed())


def landing_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in each landed file that have no label."""
    return landed_files.unknown_codes(Archive(spark, data_dir).landed())


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids that are missing from the zone lookup."""
    archive = Archive(spark, data_dir)
    return landed_files.unlisted_locations(archive.landed(), archive.zones())


def out_of_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dated outside each file's month and the revenue dropped with them."""
    return landed_files.out_of_month_rows(Archive(spark, data_dir).landed())


def profile_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure of each landed file."""
    return landed_files.profile_measures(Archive(spark, data_dir).landed())


def repeated_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates inflate each vendor's monthly trips and revenue."""
    return accounts.repeated_trips(Archive(spark, data_dir).clean())


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (dropped by cleaning) to their original charges (kept by cleaning)."""
    return accounts.fare_reversals(Archive(spark, data_dir).landed())


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract duplicates and reversed charges from the monthly revenue in the marts."""
    return accounts.net_revenue(Archive(spark, data_dir).landed())


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amounts by which totals differ from the sum of their charges."""
    return accounts.total_mismatches(Archive(spark, data_dir).clean())


def reconcile_table_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trips table with the landed files and return the mismatched days."""
    archive = Archive(spark, data_dir)
    return accounts.reconcile(archive.clean(), archive.table("loaded_trips"))


def diff_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows removed or added by the latest version of each monthly file."""
    archive = Archive(spark, data_dir)
    return editions.edition_changes(archive.landed(), archive.landed("reissued_trips"))


def reissue_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips each reissued file removes, adds or updates, grouped by changed columns."""
    archive = Archive(spark, data_dir)
    return editions.amendments(archive.landed(), archive.landed("reissued_trips"))


def screen_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag misnamed, incomplete or unexpectedly small files before they overwrite a month."""
    return editions.screen_editions(Archive(spark, data_dir).editions())


def zone_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids changed in the revised zone lookup, with the affected trips and revenue."""
    archive = Archive(spark, data_dir)
    return lookup.revision_impact(
        archive.trips(), archive.zones(), archive.revised_zones()
    )


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: columns that differ from the expected schema and the affected values."""
    return editions.layout_drift([Archive(spark, data_dir).table("drifted_trips")])


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare, distance and duration distributions."""
    return anomalies.distribution_drift(Archive(spark, data_dir).trips())


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's ten longest reporting gaps, which may indicate feed outages."""
    return outages.reporting_gaps(Archive(spark, data_dir).clean())


def vendor_outage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the missing trips and revenue on each vendor's outage days."""
    return outages.outage_losses(Archive(spark, data_dir).clean())


def surcharge_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors whose flat surcharges deviate from the most common amount."""
    return surcharges.surcharge_deviations(Archive(spark, data_dir).trips(*BOTH_ENDS))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose fare is a high outlier for their route."""
    return anomalies.fare_outliers(Archive(spark, data_dir).trips())


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a borough's demand spikes or drops."""
    archive = Archive(spark, data_dir)
    return anomalies.demand_anomalies(archive.trips(), archive.zones())
