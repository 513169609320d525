"""Registry of the reports, audits and analyses that run on an existing warehouse, keyed by name."""

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from cabledger.estimates import sample, sketches
from cabledger.models import demand as forecast
from cabledger.models import tariff, zone_kinds
from cabledger.network import balance, communities, paths, rank, regions
from cabledger.plans import stock, zone_history
from cabledger.quality import (
    accounts,
    anomalies,
    editions,
    landed_files,
    lookup,
    outages,
    surcharges,
)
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
from cabledger.sources.selection import Selection


class Analysis:
    """An analysis function and the :class:`Selection` inputs passed as its leading arguments."""

    def __init__(self, compute: Callable[..., DataFrame], *inputs: str):
        self.compute = compute
        self.inputs = inputs

    @property
    def settings(self) -> list[inspect.Parameter]:
        """The configurable parameters that follow the inputs, such as a top-N limit."""
        return list(inspect.signature(self.compute).parameters.values())[
            len(self.inputs) :
        ]

    def run(self, selection: Selection, **settings: Any) -> DataFrame:
        """Run the analysis on a selection, using defaults for any omitted settings."""
        return self.compute(*selection.parts(self.inputs), **settings)


ANALYSES = {
    # Warehouse status
    "stock": Analysis(stock.marts_stock, "warehouse", "months"),
    "editions": Analysis(stock.editions_stock, "warehouse", "months"),
    # Overview reports
    "trips_per_month": Analysis(overview.trips_per_month, "trips_table"),
    "revenue_by_payment": Analysis(overview.revenue_by_payment, "summary"),
    "vendor_tips": Analysis(overview.vendor_tips, "summary"),
    "borough_fares": Analysis(overview.borough_fares, "facts", "zones"),
    "busiest_pickup_zones": Analysis(overview.busiest_pickup_zones, "facts", "zones"),
    "top_zone_pairs": Analysis(overview.top_zone_pairs, "facts", "zones"),
    # Revenue and payments
    "monthly_summary_subtotals": Analysis(revenue.summary_subtotals, "trips", "zones"),
    "borough_monthly_growth": Analysis(
        revenue.borough_monthly_growth, "trips", "zones"
    ),
    "revenue_change_causes": Analysis(revenue.revenue_change_causes, "trips", "zones"),
    "zone_rolling_revenue": Analysis(revenue.zone_rolling_revenue, "trips"),
    "route_revenue_concentration": Analysis(
        revenue.route_revenue_concentration, "trips"
    ),
    "revenue_by_charge": Analysis(revenue.revenue_by_charge, "trips", "zones"),
    "rate_code_report": Analysis(revenue.rate_code_report, "trips"),
    "payment_mix_by_zone": Analysis(payments.payment_mix_by_zone, "trips", "zones"),
    "tip_percent_histogram": Analysis(payments.tip_percent_histogram, "trips", "zones"),
    # Demand, traffic and fleet
    "weekly_demand_profile": Analysis(demand.weekly_demand_profile, "trips", "zones"),
    "top_destinations_per_zone": Analysis(demand.top_destinations, "trips", "zones"),
    "borough_flow_matrix": Analysis(demand.borough_flow_matrix, "trips", "zones"),
    "publishable_flows": Analysis(release.publishable_flows, "trips", "zones"),
    "zone_hourly_net_flow": Analysis(demand.zone_hourly_net_flow, "trips"),
    "route_duration_percentiles": Analysis(traffic.route_duration_percentiles, "trips"),
    "hourly_congestion_index": Analysis(
        traffic.hourly_congestion_index, "trips", "zones"
    ),
    "peak_concurrent_trips": Analysis(fleet.peak_concurrent_trips, "trips"),
    "wait_to_next_pickup": Analysis(fleet.wait_to_next_pickup, "trips"),
    "poolable_trips": Analysis(fleet.poolable_trips, "trips"),
    "chain_trips_into_shifts": Analysis(shifts.chain_shifts, "trips"),
    "trips_by_zone_version": Analysis(
        zone_history.trips_by_version, "trips", "zone_history"
    ),
    # Audits of landed files
    "cleaning_audit": Analysis(landed_files.cleaning_counts, "landed", "rules"),
    "cleaning_rule_impact": Analysis(landed_files.rule_impact, "landed", "rules"),
    "landing_null_checks": Analysis(landed_files.null_checks, "landed"),
    "landing_accepted_values": Analysis(landed_files.unknown_codes, "landed"),
    "zone_reference_check": Analysis(
        landed_files.unlisted_locations, "landed", "zones"
    ),
    "out_of_month_report": Analysis(landed_files.out_of_month_rows, "landed", "rules"),
    "profile_monthly_files": Analysis(landed_files.profile_measures, "landed"),
    "repeated_trips_report": Analysis(accounts.repeated_trips, "clean"),
    "match_fare_reversals": Analysis(accounts.fare_reversals, "landed"),
    "net_revenue_bridge": Analysis(accounts.net_revenue, "landed", "rules"),
    "total_amount_mismatches": Analysis(accounts.total_mismatches, "clean"),
    "reconcile_table_with_files": Analysis(accounts.reconcile, "clean", "trips_table"),
    "diff_reissued_files": Analysis(
        editions.edition_changes, "first_deliveries", "reissues"
    ),
    "reissue_amendments": Analysis(editions.amendments, "first_deliveries", "reissues"),
    "screen_delivered_files": Analysis(editions.screen_editions, "editions", "rules"),
    "layout_drift_report": Analysis(editions.layout_drift, "delivered_files"),
    "vendor_reporting_gaps": Analysis(outages.reporting_gaps, "clean"),
    "vendor_outage_losses": Analysis(outages.outage_losses, "clean"),
    # Audits of loaded trips
    "zone_revision_impact": Analysis(
        lookup.revision_impact, "trips", "zones", "revised_zones"
    ),
    "monthly_distribution_drift": Analysis(anomalies.distribution_drift, "trips"),
    "route_fare_outliers": Analysis(anomalies.fare_outliers, "trips"),
    "daily_demand_anomalies": Analysis(anomalies.demand_anomalies, "trips", "zones"),
    "surcharge_deviations": Analysis(surcharges.surcharge_deviations, "named_trips"),
    # Zone graph analytics
    "zone_flow_rank": Analysis(rank.flow_rank, "trips", "zones"),
    "zone_fastest_paths": Analysis(paths.fastest_paths, "trips", "zones"),
    "zone_catchment_regions": Analysis(regions.catchment_regions, "trips", "zones"),
    "zone_communities": Analysis(communities.travel_districts, "trips", "zones"),
    "balance_route_matrix": Analysis(balance.balance_routes, "trips", "zones"),
    # Approximate aggregations and models fitted on demand
    "approx_trip_quantiles": Analysis(sketches.trip_quantiles, "named_trips"),
    "approx_frequent_routes": Analysis(sketches.frequent_routes, "trips"),
    "approx_route_coverage": Analysis(
        sketches.update_coverage, "warehouse", "trips", "months"
    ),
    "approx_borough_fares": Analysis(
        sample.resample_borough_fares, "warehouse", "named_trips"
    ),
    "fit_meter_tariff": Analysis(tariff.fit_tariff, "trips"),
    "forecast_zone_demand": Analysis(forecast.forecast_month, "trips", "zones"),
    "cluster_zone_profiles": Analysis(zone_kinds.cluster_zones, "trips"),
}
