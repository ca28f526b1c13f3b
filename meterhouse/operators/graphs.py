"""Root resolution and connected components using iterative joins.

Pointer jumping doubles the distance covered in each iteration, so the iteration count is logarithmic in the longest
path. Each iteration is materialized to shared storage, so losing an executor recomputes only part of one iteration.
All joins are many-to-one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.relational import join_lookup
from meterhouse.storage import materialize_with_metric, release


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find each ``node``'s ``status`` and, if it is ``ok``, its ``root`` and ``hops``.

    A root has a null parent or references itself. The status is ``ok`` if the path reaches a root, ``dangling`` if it
    references a missing node, or ``cycle`` if it never terminates.
    """
    is_root = F.col("parent").isNull() | (F.col("parent") == F.col("node"))
    paths = parents.select(
        "node",
        F.coalesce("parent", "node").alias("reached"),
        (~is_root).cast("long").alias("hops"),
        F.when(is_root, "ok").alias("status"),
    )
    is_unresolved = F.col("status").isNull()
    prev_remaining = None
    remaining = -1
    # Each iteration resolves the topmost unresolved node of every finite path. No progress means only cycles remain.
    while remaining not in (0, prev_remaining):
        ancestors = paths.select(
            F.col("node").alias("reached"),
            F.struct("reached", "hops", "status").alias("above"),
        )
        extended_paths = (
            paths.where(is_unresolved)
            .join(ancestors, "reached", "left")
            .select(
                "node",
                F.col("above.reached").alias("reached"),
                (F.col("hops") + F.col("above.hops")).alias("hops"),
                F.when(all_not_null("above"), F.col("above.status"))
                .otherwise("dangling")
                .alias("status"),
            )
        )
        prev_remaining, prev_paths = remaining, paths
        paths, remaining = materialize_with_metric(
            paths.where(~is_unresolved).unionByName(extended_paths),
            F.count_if(is_unresolved),
        )
        release(prev_paths)
    has_root = F.col("status") == "ok"
    return paths.select(
        "node",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(has_root, F.col("reached")).alias("root"),
        F.when(has_root, F.col("hops")).alias("hops"),
    )


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``lowest`` node in its connected component, given edges from ``high`` to ``low``.

    The lowest node of a component has no output row. A node's parent is its lowest neighbor. Each iteration points a
    node at its grandparent and reassigns its other edges to its parent, as in Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components" (2019). This takes one join and one aggregation, and adds no edges.
    """
    high, low, parent, to_parent = (
        F.col(name) for name in ("high", "low", "parent", "to_parent")
    )
    state, changed_count = _with_parents(edges.withColumn("moved", F.lit(True)))
    while changed_count:
        parents = state.where(to_parent).select(
            high.alias("asked"), low.alias("parent")
        )
        joined = join_lookup(
            state.withColumn("asked", F.when(to_parent, low).otherwise(high)),
            parents,
            ["asked"],
            "left",
        )
        updated_edges = joined.where(to_parent | (low != parent)).select(
            F.when(to_parent, high).otherwise(low).alias("high"),
            F.coalesce(parent, low).alias("low"),
            parent.isNotNull().alias("moved"),
        )
        prev_state, (state, changed_count) = state, _with_parents(updated_edges)
        release(prev_state)
    return state.where(to_parent).select(high.alias("node"), low.alias("lowest"))


def _with_parents(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct edges plus a copy of each node's lowest edge, flagged ``to_parent``.

    Return the result and the number of rows flagged ``moved``.
    """
    grouped = edges.withColumn("end", F.col("low")).groupingSets(
        [["high", "end"], ["high"]], "high", "end"
    )
    state = grouped.agg(F.min("low").alias("low"), F.bool_or("moved").alias("moved"))
    return materialize_with_metric(
        state.withColumn("to_parent", F.isnull("end")).drop("end"), F.count_if("moved")
    )
