"""Project an origin-destination matrix onto later marginals by iterative proportional fitting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import timestamp_ntz_lit
from cabledger.network.fixed_point import Step, solve_fixed_point
from cabledger.network.links import filter_known_routes
from cabledger.operators.saved import MaterializedResult, save
from cabledger.schema import ROUTE_KEYS

STEPS_PER_PASS = 3
TOLERANCE = 1e-10

# Number of tiles per matrix dimension. Tiling distributes the cells evenly across tasks.
NUM_TILES = 32


def balance_routes(
    trips: DataFrame, zones: DataFrame, later_from: datetime, smoothing: float = 0.1
) -> DataFrame:
    """Scale the base-period matrix to match each zone's later pickup and drop-off totals.

    A cell's prior is its share of base-period trips plus ``smoothing`` times the product of its
    zones' later shares, so previously unseen routes can still receive trips. The result has a cell
    for every pair of pickup and drop-off zones that each have later trips, so its size is bounded
    by the zone lookup regardless of trip volume.
    """
    is_later = F.col("pickup_datetime") >= timestamp_ntz_lit(later_from)
    routes = trips.groupBy(*ROUTE_KEYS).agg(
        F.count_if(~is_later).alias("base_trips"),
        F.count_if(is_later).alias("later_trips"),
    )
    matrix = _build_prior_matrix(filter_known_routes(routes, zones), smoothing)
    fit_pickups = _make_scaling_step(
        matrix, "pickups", "pu_location_id", given="do_location_id"
    )
    fit_dropoffs = _make_scaling_step(
        matrix, "dropoffs", "do_location_id", given="pu_location_id"
    )
    dropoff_log_factors = solve_fixed_point(
        matrix.rows.selectExpr("do_location_id AS zone", "0D AS value").distinct(),
        lambda log_factors: fit_dropoffs(fit_pickups(log_factors)),
        STEPS_PER_PASS,
        TOLERANCE,
    )
    pickup_log_factors = fit_pickups(dropoff_log_factors)
    return (
        matrix.rows.join(
            pickup_log_factors.toDF("pu_location_id", "pickup_log"), "pu_location_id"
        )
        .join(
            dropoff_log_factors.toDF("do_location_id", "dropoff_log"), "do_location_id"
        )
        .withColumn("projected_trips", F.expr("prior * exp(pickup_log + dropoff_log)"))
        .select(*ROUTE_KEYS, "base_trips", "later_trips", "projected_trips")
    )


def _build_prior_matrix(routes: DataFrame, smoothing: float) -> MaterializedResult:
    """Build each cell's trip counts, ``prior``, and target ``pickups`` and ``dropoffs`` marginals."""
    observed = save(routes, base=F.sum("base_trips"), later=F.sum("later_trips"))
    base_total, later_total = (
        float(observed.figures[period] or 1) for period in ("base", "later")
    )

    def build_marginal(
        zone_col: str, total_col: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        return (
            observed.rows.filter("later_trips > 0")
            .groupBy(zone_col)
            .agg(F.sum("later_trips").alias(total_col))
            .withColumn(hash_col, F.pmod(F.hash(zone_col), NUM_TILES))
            .withColumn(replica_col, F.expr(f"explode(sequence(0, {NUM_TILES - 1}))"))
        )

    origins = build_marginal("pu_location_id", "pickups", "tile_row", "tile_column")
    destinations = build_marginal(
        "do_location_id", "dropoffs", "tile_column", "tile_row"
    )
    expected_share = F.col("pickups") / later_total * F.col("dropoffs") / later_total
    return save(
        origins.join(destinations, ["tile_row", "tile_column"])
        .drop("tile_row", "tile_column")
        .join(observed.as_lookup(), list(ROUTE_KEYS), "left")
        .fillna(0, ["base_trips", "later_trips"])
        .withColumn(
            "prior", F.col("base_trips") / base_total + smoothing * expected_share
        )
    )


def _make_scaling_step(
    matrix: MaterializedResult, total_col: str, zone_col: str, given: str
) -> Step:
    """Return a step that fits the ``zone_col`` factors to ``total_col`` from the ``given`` factors.

    Scaling factors are kept in log space so that every accelerated iterate stays positive.
    """
    cells = matrix.as_lookup().selectExpr(
        f"{given} AS zone", zone_col, f"prior / {total_col} AS part"
    )
    log_factor = F.expr("-ln(sum(part * exp(value))) AS value")
    return (
        lambda df: df.join(cells, "zone")
        .groupBy(F.expr(f"{zone_col} AS zone"))
        .agg(log_factor)
    )
