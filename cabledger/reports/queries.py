"""Predefined report queries over an archive."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.marts import monthly_summary
from cabledger.reports import (
    demand,
    fleet,
    overview,
    payments,
    release,
    revenue,
    shifts,
    traffic,
)
from cabledger.sources.archive import Archive


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips table's rows per pickup month."""
    return overview.trips_per_month(Archive(spark, data_dir).clean())


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the summary's revenue, fare and tip percentage by month and payment type."""
    archive = Archive(spark, data_dir)
    return overview.revenue_by_payment(
        monthly_summary(archive.trips(), archive.zones())
    )


def vendor_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vendors by tip percentage, with their revenue."""
    archive = Archive(spark, data_dir)
    return overview.vendor_tips(monthly_summary(archive.trips(), archive.zones()))


def borough_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average fare and average tip percentage per pickup borough."""
    archive = Archive(spark, data_dir)
    return overview.borough_fares(archive.trips(), archive.zones())


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 zones with the most pickups, with their average fare."""
    archive = Archive(spark, data_dir)
    return overview.busiest_pickup_zones(archive.trips(), archive.zones())


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 zone pairs with the most trips, with their average total amount."""
    archive = Archive(spark, data_dir)
    return overview.top_zone_pairs(archive.trips(), archive.zones())


def monthly_summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary to payment type, vendor and month subtotals and a grand total."""
    archive = Archive(spark, data_dir)
    return revenue.summary_subtotals(archive.trips(), archive.zones())


def borough_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's month-over-month growth and year-to-date revenue."""
    archive = Archive(spark, data_dir)
    return revenue.borough_monthly_growth(archive.trips(), archive.zones())


def revenue_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's monthly revenue change into volume, price and route mix effects."""
    archive = Archive(spark, data_dir)
    return revenue.revenue_change_causes(archive.trips(), archive.zones())


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily trips and revenue with 7-day and 28-day rolling totals."""
    return revenue.zone_rolling_revenue(Archive(spark, data_dir).trips())


def route_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by revenue and flag the top routes that account for 80% of the total."""
    return revenue.route_revenue_concentration(Archive(spark, data_dir).trips())


def revenue_by_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each borough's monthly revenue into its eight charge components."""
    archive = Archive(spark, data_dir)
    return revenue.revenue_by_charge(archive.trips(), archive.zones())


def rate_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by rate code and month."""
    return revenue.rate_code_report(Archive(spark, data_dir).trips())


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's pickups by payment type."""
    archive = Archive(spark, data_dir)
    return payments.payment_mix_by_zone(archive.trips(), archive.zones())


def tip_percent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tip percentages for card trips in each borough."""
    archive = Archive(spark, data_dir)
    return payments.tip_percent_histogram(archive.trips(), archive.zones())


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's average demand for every hour of the week."""
    archive = Archive(spark, data_dir)
    return demand.weekly_demand_profile(archive.trips(), archive.zones())


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's three most common destinations in every month."""
    archive = Archive(spark, data_dir)
    return demand.top_destinations(archive.trips(), archive.zones())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flows between boroughs, each with its reverse flow."""
    archive = Archive(spark, data_dir)
    return demand.borough_flow_matrix(archive.trips(), archive.zones())


def publishable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count origin-destination trips at the finest granularity that meets the privacy threshold."""
    archive = Archive(spark, data_dir)
    return release.publishable_flows(archive.trips(), archive.zones())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly net flow of cabs (drop-offs minus pickups)."""
    return demand.zone_hourly_net_flow(Archive(spark, data_dir).trips())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles per route, for weekdays and weekends."""
    return traffic.route_duration_percentiles(Archive(spark, data_dir).trips())


def hourly_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much congestion increases trip duration, by borough and hour."""
    archive = Archive(spark, data_dir)
    return traffic.hourly_congestion_index(archive.trips(), archive.zones())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips, a lower bound on the fleet size."""
    return fleet.peak_concurrent_trips(Archive(spark, data_dir).trips())


def wait_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long a cab idles between a drop-off and the zone's next pickup."""
    return fleet.wait_to_next_pickup(Archive(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that could have shared a cab with another on the same route."""
    return fleet.poolable_trips(Archive(spark, data_dir).trips())


def chain_trips_into_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain trips into feasible cab shifts."""
    return shifts.chain_shifts(Archive(spark, data_dir).trips())
