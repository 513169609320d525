"""Scalable parallel versions of two sequential operations: running clamp and chain head lookup."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.operators.saved import MaterializedResult, save

BLOCK_ROWS = 256
IDS_PER_RANGE = 1 << 18


def running_clamp(
    bounds: DataFrame, row_count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Clamp a running value, starting at 0, to each row's ``low`` and ``high`` in order.

    Adds ``before``, the value before the row's bounds are applied. The ``row_count`` rows must be
    indexed from 0 by ``place``. A block of clamps composes into a single clamp, so each block's
    initial value comes from a much smaller recursive prefix scan.
    """

    def clamp(value: Column, row: Column) -> Column:
        return F.least(F.greatest(value, row["low"]), row["high"])

    def append_clamped(acc: Column, row: Column) -> Column:
        return F.concat(acc, F.array(clamp(F.element_at(acc, -1), row)))

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", *bounds.drop("place").columns))
    )
    block_id = F.expr(f"place DIV {block_rows} AS block")
    blocks = bounds.groupBy(block_id).agg(sorted_rows.alias("members"))
    if row_count <= block_rows:
        seeded_blocks = blocks.withColumn("before", F.lit(0).cast("long"))
    else:
        blocks = save(blocks).rows
        bound_exprs = (
            F.aggregate("members", F.lit(sign * 2**62), clamp) for sign in (-1, 1)
        )
        block_bounds = blocks.select("block", *bound_exprs).toDF("place", "low", "high")
        initial_values = running_clamp(
            block_bounds, -(-row_count // block_rows), block_rows
        )
        seeded_blocks = blocks.join(
            initial_values.selectExpr("place AS block", "before"), "block"
        )
    values = F.slice(
        F.aggregate("members", F.array("before"), append_clamped), 1, F.size("members")
    )
    return seeded_blocks.select(
        F.inline(
            F.zip_with(
                "members", values, lambda row, value: row.withField("before", value)
            )
        )
    )


def find_chain_heads(edges: DataFrame, stretch_ids: int = IDS_PER_RANGE) -> DataFrame:
    """Return the ``head`` (first id) of the chain for each ``id`` with a ``previous`` pointer.

    Chains are first resolved locally within each range of ``stretch_ids`` consecutive ids. Only ids
    referenced from another range need further passes; these are few if linked ids are mostly close.
    """

    def find_local_heads(range_table: pa.Table) -> pa.Table:
        ids, previous_ids = map(
            np.asarray, range_table.sort_by("id").select(["id", "previous"]).columns
        )
        previous_idx = np.searchsorted(ids[:-1], previous_ids)
        root_idx = np.where(
            ids[previous_idx] == previous_ids, previous_idx, np.arange(len(ids))
        )
        for _ in range(len(ids).bit_length()):
            root_idx = root_idx[root_idx]
        return pa.table({"id": ids, "head": previous_ids[root_idx]})

    local_heads = save(
        edges.selectExpr("bigint(id)", "bigint(previous)", f"id DIV {stretch_ids}")
        .toDF("id", "previous", "stretch")
        .groupBy("stretch")
        .applyInArrow(find_local_heads, "id bigint, head bigint")
    ).rows
    cross_range_edges = local_heads.filter(
        f"id DIV {stretch_ids} <> head DIV {stretch_ids}"
    )
    target_ids = save(cross_range_edges.selectExpr("head AS id").distinct())
    if not target_ids.count:
        return local_heads
    boundary_edges = local_heads.join(target_ids.as_lookup(), "id", "semi").toDF(
        "id", "previous"
    )
    global_heads = (
        _find_heads_by_pointer_jumping(boundary_edges)
        .as_lookup()
        .selectExpr("id AS head", "head AS further")
    )
    return local_heads.join(global_heads, "head", "left").selectExpr(
        "id", "coalesce(further, head) AS head"
    )


def _find_heads_by_pointer_jumping(edges: DataFrame) -> MaterializedResult:
    """Resolve a chain of n ids in about log2(n) passes, doubling the pointer distance each pass."""
    unresolved_count = F.expr("count_if(NOT is_settled)")
    state = save(
        edges.selectExpr("id", "previous AS head", "false AS is_settled"),
        open=unresolved_count,
    )
    while state.figures["open"]:
        ancestors = state.rows.toDF("head", "further", "was_settled")
        updated_df = (
            state.rows.filter("NOT is_settled")
            .join(ancestors, "head", "left")
            .selectExpr("id", "coalesce(further, head)", "coalesce(was_settled, true)")
        )
        previous_state = state
        state = save(
            state.rows.filter("is_settled").union(updated_df), open=unresolved_count
        )
        previous_state.release()
    return state
