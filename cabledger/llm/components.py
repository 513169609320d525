"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size. A node's neighbours are only ever
reduced to their minimum, which uses map-side aggregation, so high-degree nodes do not skew it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.operators.saved import MaterializedResult, save

EDGES_PER_TASK = 100_000


def _find_min_parents(links: DataFrame, num_partitions: int) -> MaterializedResult:
    """Find each child's minimum parent and count the nodes that have not converged to a star."""
    nodes = (
        links.select(
            F.col("child").alias("node"), "parent", F.lit(False).alias("is_parent")
        )
        .union(links.select("parent", F.lit(None), F.lit(True)))
        .groupBy("node")
        .agg(
            F.min("parent").alias("least"),
            ((F.min("parent") != F.max("parent")) | F.bool_or("is_parent")).alias(
                "is_unsettled"
            ),
        )
        .filter(F.col("least").isNotNull())
    )
    return save(nodes.coalesce(num_partitions), unsettled=F.count_if("is_unsettled"))


def _large_star(links: DataFrame, parents: MaterializedResult) -> DataFrame:
    """Relink each child to its parent's minimum parent, if there is one."""
    joined = links.join(parents.rows, F.col("parent") == F.col("node"), "left")
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame, parents: MaterializedResult) -> DataFrame:
    """Link each child, and all its other parents, to its minimum parent."""
    joined = links.join(parents.rows, F.col("child") == F.col("node"))
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(new_child.alias("child"), F.col("least").alias("parent"))


def connected_components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edges`` has two columns of one orderable type. Direction, duplicates and self-loops are
    ignored. ``num_edges`` sets the partition count for the iterations, which are numerous and far
    smaller than the enclosing job.
    """
    pairs = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    links = pairs.select(F.greatest("one", "other"), F.least("one", "other")).toDF(
        "child", "parent"
    )
    step, next_step = _small_star, _large_star
    num_partitions = num_edges // EDGES_PER_TASK + 2
    stale_results = []
    while (parents := _find_min_parents(links, num_partitions)).figures["unsettled"]:
        new_links = save(step(links, parents).distinct().coalesce(num_partitions))
        for result in (*stale_results, parents):
            result.release()
        links, stale_results, step, next_step = (
            new_links.rows,
            [new_links],
            next_step,
            step,
        )
    return parents.rows.select("node", F.col("least").alias("root"))
