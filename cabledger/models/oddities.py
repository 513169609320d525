"""Detect meter faults and fraud by scoring each trip's deviation from its peer groups."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.keys import group_key
from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.order_statistics import values_at_ranks
from cabledger.operators.saved import save
from cabledger.schema import CHARGE_COLUMNS, ROUTE_KEYS

MIN_PEERS = 20
ANOMALY_THRESHOLD = 3
FLAT_RATE_CODE = 2
JOINS_PER_METHOD = 6

# Values are discretized on a log scale, in steps of about two percent.
STEPS_PER_LOG = 50
STEPS_PER_BAND = 12

QUANTILE_RANKS_SQL = {
    "low": "(n + 19) DIV 20",
    "middle": "(n + 1) DIV 2",
    "high": "(19 * n + 19) DIV 20",
}

# Maps each anomaly signal to the column it is computed from.
SIGNALS = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
    "tip": "tip_amount",
    "toll": "tolls_amount",
    "rate": "flat_fare",
    "total": "total_gap",
}
FARE_BAND, DISTANCE_BAND, DURATION_BAND = (
    f"{signal}_steps DIV {STEPS_PER_BAND}"
    for signal in ("fare", "distance", "duration")
)


class PeerComparison(NamedTuple):
    """A signal and the grouping expressions that define a trip's peer group."""

    signal: str
    peers: tuple[str, ...]


BOROUGH_COLUMNS = ("pu_borough", "do_borough")

# Each signal uses its first comparison with enough peers and otherwise falls back to all trips,
# so trips with rare codes or locations are still scored.
PEER_COMPARISONS = (
    PeerComparison("fare", ("ratecode_id", DISTANCE_BAND, DURATION_BAND)),
    PeerComparison("fare", ("ratecode_id", DISTANCE_BAND)),
    PeerComparison("fare", (DISTANCE_BAND,)),
    PeerComparison("distance", ROUTE_KEYS),
    PeerComparison("distance", BOROUGH_COLUMNS),
    PeerComparison("duration", (DISTANCE_BAND,)),
    PeerComparison("tip", ("payment_type", FARE_BAND)),
    PeerComparison("tip", (FARE_BAND,)),
    PeerComparison("toll", BOROUGH_COLUMNS),
    PeerComparison("toll", (DISTANCE_BAND,)),
    PeerComparison("rate", BOROUGH_COLUMNS),
    PeerComparison("total", ("vendor_id",)),
)

# Lower bound on each signal's spread, in steps, for peer groups with little or no variance.
MIN_SPREADS = dict(fare=8, distance=12, duration=12, tip=20, toll=25, rate=50, total=25)

DISPLAY_COLUMNS = (
    "pickup_datetime",
    "vendor_id",
    *ROUTE_KEYS,
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def _add_plan_barrier(df: DataFrame) -> DataFrame:
    # Whole-stage codegen would fuse the scan, signal expressions and joins into one method too
    # large for the JVM to compile. observe() splits the generated code without a shuffle.
    return df.observe(f"scored_trips_{uuid4().hex}", F.count("*"))


def _discretize_signals(trips: DataFrame, shown: Sequence[str] = ()) -> DataFrame:
    """Return discretized signals as ``<signal>_steps`` and peer group keys as ``peers_<n>``."""
    charges_sql = " + ".join(
        f"nanvl(nvl({charge}, 0D), 0D)" for charge in CHARGE_COLUMNS
    )
    step_cols = {
        f"{signal}_steps": F.rint(
            F.sign(column) * F.log1p(F.abs(column)) * STEPS_PER_LOG
        )
        for signal, column in SIGNALS.items()
    }
    peer_keys = (
        group_key(n, spec.peers).alias(f"peers_{n}")
        for n, spec in enumerate(PEER_COMPARISONS)
    )
    discretized = (
        trips.withColumn("total_gap", F.expr(f"total_amount - ({charges_sql})"))
        .withColumn(
            "flat_fare", F.expr(f"IF(ratecode_id = {FLAT_RATE_CODE}, fare_amount, 0)")
        )
        .withColumns({name: expr.try_cast("int") for name, expr in step_cols.items()})
    )
    return discretized.select(*shown, *step_cols, *peer_keys)


def fit_norms(trips: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles for each ``signal`` and ``peers`` group.

    ``peers`` is null for the global baseline; other groups need at least ``MIN_PEERS`` trips.
    Percentiles are robust to the outliers they are meant to detect.
    """
    groups = [(spec.signal, f"peers_{n}") for n, spec in enumerate(PEER_COMPARISONS)]
    groups += [(signal, "NULL") for signal in SIGNALS]
    stack_args = ", ".join(
        f"'{signal}', {peer_key}, {signal}_steps" for signal, peer_key in groups
    )
    unpivoted = _add_plan_barrier(_discretize_signals(trips)).selectExpr(
        f"stack({len(groups)}, {stack_args}) AS (signal, peers, steps)"
    )
    non_null = unpivoted.filter("steps IS NOT NULL")
    norms = values_at_ranks(non_null, ["signal", "peers"], "steps", QUANTILE_RANKS_SQL)
    return save(norms.filter(f"n >= {MIN_PEERS} OR peers IS NULL").drop("n")).rows


def _score_sql(signal: str, low: object, median: object, high: object) -> str:
    deviation = f"{signal}_steps - ({median})"
    spread = f"IF({deviation} > 0, {high} - ({median}), {median} - ({low}))"
    return f"abs({deviation}) / greatest({spread}, {MIN_SPREADS[signal]})"


def score_trips(
    norms: DataFrame, trips: DataFrame, shown: Sequence[str] = DISPLAY_COLUMNS
) -> DataFrame:
    """Return each trip with its ``anomaly_score`` and its highest-scoring signal.

    A signal scores 0 at the peer median and 1 at the 5th or 95th percentile, subject to
    ``MIN_SPREADS``. The trip's score is the maximum over its signals.
    """
    peer_norms = broadcast_if_small(norms.filter("peers IS NOT NULL").drop("signal"))
    scored = _discretize_signals(trips, shown)
    exprs_by_signal = {signal: ["NULL"] for signal in SIGNALS}
    for n, spec in enumerate(PEER_COMPARISONS):
        scored = (
            (scored if n % JOINS_PER_METHOD else _add_plan_barrier(scored))
            .join(peer_norms, F.expr(f"peers_{n} = peers"), "left")
            .withColumn(
                f"score_{n}", F.expr(_score_sql(spec.signal, *QUANTILE_RANKS_SQL))
            )
            .drop("peers", f"peers_{n}", *QUANTILE_RANKS_SQL)
        )
        exprs_by_signal[spec.signal].append(f"score_{n}")
    for signal, *quantiles in (
        norms.filter("peers IS NULL").select("signal", *QUANTILE_RANKS_SQL).collect()
    ):
        exprs_by_signal[signal].append(_score_sql(signal, *quantiles))
    scores = {
        signal: f"coalesce({', '.join(exprs)})"
        for signal, exprs in exprs_by_signal.items()
    }
    when_clauses = " ".join(
        f"WHEN {score} THEN '{signal}'" for signal, score in scores.items()
    )
    return _add_plan_barrier(scored).selectExpr(
        *shown,
        f"greatest(0D, {', '.join(scores.values())}) AS anomaly_score",
        f"CASE nullif(anomaly_score, 0) {when_clauses} END AS main_signal",
        f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_suspect",
    )


def compare_with_inspections(norms: DataFrame, inspected_trips: DataFrame) -> DataFrame:
    """Count flagged trips per inspection ``verdict``, and those whose main signal matches it.

    The flagged share of ``sound`` trips is the false positive rate. Open cases have no verdict.
    """
    return (
        score_trips(norms, inspected_trips, ["verdict"])
        .groupBy("verdict")
        .agg(
            F.count("*").alias("trips"),
            F.count_if("is_suspect").alias("suspects"),
            F.expr("count_if(is_suspect AND main_signal = verdict) AS same_reason"),
            F.expr("count_if(is_suspect) / count(*) AS suspect_share"),
            F.avg("anomaly_score").alias("avg_score"),
        )
    )
