"""Check that totals match whether labels are joined before or after aggregation."""

import math

import pytest
from pyspark.sql import functions as F

from cabledger.operators.labelling import Mean, aggregate_trips
from tests.rows import (
    assert_same_rows,
    make_route_trip,
    make_staged_trips_df,
    table_rows,
    values,
    make_zones_df,
)

# IDs 1 and 2 share a borough, ID 3 has a null borough, and ID 4 is a duplicate join key.
ZONES = [
    (1, "Hill", "A"),
    (2, "Hill", "B"),
    (3, None, "C"),
    (4, "Dale", "D"),
    (4, "Hill", "D"),
]
TRIPS = [
    make_route_trip(1, 1, tip_amount=1.0),
    make_route_trip(1, 1, tip_amount=2.0),
    make_route_trip(2, 1, tip_amount=6.0),
    make_route_trip(4, 1, tip_amount=None),
    make_route_trip(3, 1, vendor_id=6),
    make_route_trip(None, 1, vendor_id=None, tip_amount=math.nan),
]


def compute_totals(trips_df, zones_df):
    group_keys = ["pu_borough", "vendor_name"]
    return aggregate_trips(
        trips_df, zones_df, group_keys, trips=F.count("*"), tip=Mean("tip_amount")
    )


@pytest.mark.parametrize("names_first", [True, False])
def test_groups_merge_by_label_with_trip_weighted_means(spark, names_first):
    trips_df = (
        make_staged_trips_df(spark, TRIPS, ZONES)
        if names_first
        else table_rows(spark, TRIPS)
    )
    actual = values(
        compute_totals(trips_df, make_zones_df(spark, ZONES)),
        "pu_borough",
        "trips",
        "tip",
    )
    assert_same_rows(actual, [("Hill", 4, 3.0), ("Dale", 1, None), (None, 2, math.nan)])


def test_unlabelled_trips_require_zone_lookup(spark):
    with pytest.raises(ValueError, match="needs the zone lookup"):
        compute_totals(table_rows(spark, TRIPS), None)
