"""Registry of the streaming jobs that consume the trip feed, keyed by name."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cabledger.schema import REQUIRED_COLUMNS, BASE_TRIP_SCHEMA
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming import demand, resends, totals


class FeedJob(NamedTuple):
    """A feed job definition: its stream writer factory, result reader and input columns."""

    track: Callable[[Warehouse, DataFrame], DataStreamWriter]
    result: Callable[[Warehouse], DataFrame]
    columns: Sequence[str]


FEED_JOBS = {
    "monthly_summary": FeedJob(
        totals.track_summary,
        lambda warehouse: totals.live_summary_table(warehouse).read(),
        (*REQUIRED_COLUMNS, "vendor_id", "payment_type", "pu_location_id"),
    ),
    "reject_rate_alerts": FeedJob(
        totals.track_reject_rates,
        lambda warehouse: totals.reject_rates_table(warehouse).read(),
        (*REQUIRED_COLUMNS, "vendor_id"),
    ),
    "vendor_freshness": FeedJob(
        totals.track_last_pickups,
        totals.vendor_freshness,
        (*REQUIRED_COLUMNS, "vendor_id"),
    ),
    "zone_demand_windows": FeedJob(
        demand.track_windows,
        lambda warehouse: demand.windows_table(warehouse).read(),
        (*REQUIRED_COLUMNS, "pu_location_id"),
    ),
    "zone_busy_spells": FeedJob(
        demand.track_spells,
        demand.busy_spells,
        (*REQUIRED_COLUMNS, "pu_location_id"),
    ),
    "drop_resent_trips": FeedJob(
        resends.drop_resent, resends.distinct_trips, tuple(BASE_TRIP_SCHEMA)
    ),
}
