"""Enrich individual trips or trip aggregates with labels and zone names."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import first_of_month_sql, month_start_sql
from cabledger.functions.labels import CODE_LISTS
from cabledger.functions.money import money_sum
from cabledger.operators.joins import broadcast_if_small
from cabledger.schema import AMOUNT_COLUMNS

# Column prefixes for a trip's pickup and dropoff.
PICKUP = "pu"
DROPOFF = "do"
BOTH_ENDS = (PICKUP, DROPOFF)

LABELS_SQL = {
    **{code_list.label_column: code_list.label_sql() for code_list in CODE_LISTS},
    "trip_month": month_start_sql("pickup_datetime"),
}


class KeyEncoding(NamedTuple):
    """SQL expressions that derive a numeric code from a trip and decode it to a grouping key."""

    code: str
    key: str


KEY_ENCODINGS = {
    "trip_month": KeyEncoding(
        f"{first_of_month_sql('pickup_datetime')} AS first_of_month",
        "CAST(first_of_month AS TIMESTAMP_NTZ)",
    ),
    **{
        code_list.label_column: KeyEncoding(
            code_list.code_column, code_list.label_sql()
        )
        for code_list in CODE_LISTS
    },
    "pu_borough": KeyEncoding("pu_location_id", "pu_borough"),
    "pu_zone": KeyEncoding("pu_location_id", "pu_zone"),
    "do_borough": KeyEncoding("do_location_id", "do_borough"),
    "do_zone": KeyEncoding("do_location_id", "do_zone"),
}


@dataclass(frozen=True)
class Mean:
    """Metric specification for :func:`aggregate_trips`: the mean of a column's non-null values."""

    column: str

    def total(self) -> Column:
        return (
            money_sum(self.column)
            if self.column in AMOUNT_COLUMNS
            else F.sum(self.column)
        )


def zone_columns_sql(prefix: str) -> list[str]:
    """Return expressions that alias the zone lookup columns with a pickup or dropoff prefix."""
    return [
        f"location_id AS {prefix}_location_id",
        f"borough AS {prefix}_borough",
        f"zone_name AS {prefix}_zone",
    ]


def with_labels(trips: DataFrame) -> DataFrame:
    """Add the labels of the four coded fields and the pickup's ``trip_month``."""
    return trips.withColumns({name: F.expr(sql) for name, sql in LABELS_SQL.items()})


def join_zones(
    df: DataFrame, zones: DataFrame, prefixes: Sequence[str] = BOTH_ENDS
) -> DataFrame:
    """Add the borough and zone name for each prefix, letting Spark choose the join strategy.

    Ids missing from the lookup get null names; duplicate ids in the lookup fan out the rows.
    """
    for prefix in prefixes:
        df = df.join(
            zones.selectExpr(zone_columns_sql(prefix)), f"{prefix}_location_id", "left"
        )
    return df


def with_zones(
    trips: DataFrame, zones: DataFrame, prefixes: Sequence[str] = BOTH_ENDS
) -> DataFrame:
    """Apply :func:`join_zones` to trips, broadcasting the lookup if small to avoid a shuffle."""
    return join_zones(trips, broadcast_if_small(zones), prefixes)


def pre_aggregate_trips(
    trips: DataFrame, zones: DataFrame, keys: Sequence[str], /, **figures: Column
) -> DataFrame:
    """Aggregate by the codes and ids underlying ``keys``, then look up their labels.

    This takes at least a third less time than joining every trip and grouping by strings, and
    avoids join skew. Several codes may share a label, so the result must be re-aggregated by key.
    """
    encodings = {key: KEY_ENCODINGS.get(key, KeyEncoding(key, key)) for key in keys}
    code_exprs = dict.fromkeys(encoding.code for encoding in encodings.values())
    partial_aggs = trips.groupBy(*map(F.expr, code_exprs)).agg(*_alias_metrics(figures))
    prefixes = [
        prefix
        for prefix in BOTH_ENDS
        if f"{prefix}_borough" in keys or f"{prefix}_zone" in keys
    ]
    return join_zones(partial_aggs, zones, prefixes).selectExpr(
        *(f"{encoding.key} AS {key}" for key, encoding in encodings.items()), *figures
    )


def aggregate_trips(
    trips: DataFrame,
    zones: DataFrame | None,
    keys: Sequence[str],
    /,
    **figures: Column | Mean,
) -> DataFrame:
    """Compute trip counts, sums and means by ``keys``, which may include labels and zone names.

    Input that already has every key column, such as the fact table, is grouped directly and does
    not need ``zones``. Other input goes through :func:`pre_aggregate_trips`.
    """
    additive_metrics, output_exprs = {}, []
    for name, metric in figures.items():
        if isinstance(metric, Mean):
            additive_metrics |= {
                f"{name}_total": metric.total(),
                f"{name}_count": F.count(metric.column),
            }
            output_exprs.append(f"try_divide({name}_total, {name}_count) AS {name}")
        else:
            additive_metrics[name] = metric
            output_exprs.append(name)
    if set(keys) <= set(trips.columns):
        totals = trips.groupBy(*keys).agg(*_alias_metrics(additive_metrics))
    elif zones is None:
        raise ValueError(
            f"grouping these trips by {', '.join(keys)} needs the zone lookup"
        )
    else:
        merge_exprs = (F.expr(f"sum({name}) AS {name}") for name in additive_metrics)
        totals = (
            pre_aggregate_trips(trips, zones, keys, **additive_metrics)
            .groupBy(*keys)
            .agg(*merge_exprs)
        )
    return totals.selectExpr(*keys, *output_exprs)


def _alias_metrics(figures: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in figures.items()]
