"""Rollups, cycle detection and reachability for hierarchies where each ``node`` has at most one parent, ``above``.

Pointer jumping doubles the edge length in each iteration, so the iteration count is logarithmic in the longest path.
The transitive closure is never built: an iteration holds one or two rows per node, regardless of path or cycle length.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.money import sum_columns
from meterhouse.operators.relational import join_totals, join_lookup, union_by_name
from meterhouse.operators.running import add_running_totals
from meterhouse.storage import materialize, materialize_with_metric, release


def _doubling_links(edges: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the jump pointers spanning 1, 2, 4, ... hops until none remain, releasing the previous set each time."""
    hops, (jumps, count) = 1, materialize_with_metric(edges, F.count("*"))
    while count:
        yield hops, jumps
        doubled = join_lookup(
            jumps.selectExpr("node", "above AS via"),
            jumps.selectExpr("node AS via", "above"),
            ["via"],
        )
        prev_jumps, (jumps, count) = jumps, materialize_with_metric(
            doubled.drop("via"), F.count("*")
        )
        release(prev_jumps)
        hops *= 2


def reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` in ``start_nodes`` and all of its ancestors. Cycles are supported."""
    visited, count = materialize_with_metric(start_nodes.distinct(), F.count("*"))
    for _, jumps in _doubling_links(edges):
        prev_visited, prev_count = visited, count
        extended = visited.union(visited.join(jumps, "node").select("above"))
        visited, count = materialize_with_metric(extended.distinct(), F.count("*"))
        release(prev_visited)
        if count == prev_count:
            break
    return visited


def subtree_totals(
    edges: DataFrame, df: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Sum measures over each ``node``'s subtree per ``keys``. ``height`` is the distance to the deepest summed row.

    The graph must be acyclic.
    """

    def merge_totals(*parts: DataFrame) -> DataFrame:
        return materialize(
            union_by_name(parts)
            .groupBy("node", *keys)
            .agg(F.max("height").alias("height"), *sum_columns(*measures))
        )

    totals = merge_totals(df.withColumn("height", F.lit(0)))
    for hops, jumps in _doubling_links(edges):
        ancestor_cols = {"node": F.col("above"), "height": F.col("height") + hops}
        propagated = join_lookup(totals, jumps, ["node"]).withColumns(ancestor_cols)
        prev_totals = totals
        totals = merge_totals(totals, propagated)
        release(prev_totals)
    return totals


def cycle_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's lowest node as ``loop`` and the distance to it as ``hops``.

    Each iteration prunes nodes with no incoming edge or a dangling outgoing edge. The remaining nodes track the
    lowest node along their path.
    """
    lowest = F.struct(F.col("node").alias("loop"), F.lit(0).alias("hops")).alias(
        "lowest"
    )
    members = edges.select("node", "above", lowest)
    jump_length = 1
    prev_count = None
    changed = True
    while (count := members.count()) and (changed or count != prev_count):
        candidate = F.struct(
            "lowest.loop", (F.col("lowest.hops") + jump_length).alias("hops")
        )
        successors = members.select(
            F.col("node").alias("above"),
            F.col("above").alias("further"),
            candidate.alias("passed"),
        )
        referenced = members.join(
            members.selectExpr("above AS node").distinct(), "node"
        )
        next_members = join_lookup(referenced, successors, ["above"]).selectExpr(
            "node",
            "further AS above",
            "least(lowest, passed) AS lowest",
            "passed < lowest AS improved",
        )
        prev_members, (members, changed) = members, materialize_with_metric(
            next_members, F.count_if("improved")
        )
        release(prev_members)
        jump_length, prev_count = 2 * jump_length, count
    return members.select("node", "lowest.*")


def cycle_heights(members: DataFrame) -> DataFrame:
    """Compute ``loop_height``, the maximum shortest-path distance to each ``node`` of :func:`cycle_members`.

    The input ``height`` is the height of the tree rooted at the node. A path from a node with fewer ``hops`` wraps
    around through the cycle's lowest node, so its length is the signed difference in hops plus the cycle length.
    """
    distance = F.col("height") + F.col("hops")
    cycle_stats = members.groupBy("loop").agg(
        F.count("*").alias("length"), F.max(distance).alias("overall")
    )
    running_max = add_running_totals(
        members.select("loop", "hops", "height"),
        ["loop"],
        ["hops"],
        F.max,
        nearer=distance,
    )
    joined = members.join(
        running_max.selectExpr("loop", "hops + 1 AS hops", "nearer"),
        ["loop", "hops"],
        "left",
    )
    height = F.greatest("overall", F.col("nearer") + F.col("length")) - F.col("hops")
    return join_totals(joined, cycle_stats, "loop").select(
        "node", height.cast("int").alias("loop_height")
    )
