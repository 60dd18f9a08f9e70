"""Resolve parent-child hierarchies by pointer jumping.

Nodes are rows of ``site``, ``id`` and ``parent``, unique by site and id. Each pass multiplies the
distance traversed from every node, so a chain of depth d takes about log4(d) passes with one row
per node. No site is collected into a single task, and no ancestor-descendant pairs are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import (
    MaterializedFrame,
    materialize_lookup,
    materialize_with_metrics,
)

HOPS_PER_PASS = 3
EXPECTED_MAX_DEPTH = 200
NODE_KEY = ["site", "id"]


def resolve_hierarchy(
    nodes: DataFrame,
    label: Column,
    separator: str = "/",
    usual_depth: int = EXPECTED_MAX_DEPTH,
) -> DataFrame:
    """Resolve every node's ancestor chain. Returns ``site``, ``id`` and:

    ``status``: 'rooted', 'orphan' if the chain references a missing parent, or 'loop' if it reaches a cycle.
    ``top``, ``depth`` and ``route``: for rooted nodes, the root, the distance from it, and
    the path of labels from the root to the node.

    Routes are initially capped at ``usual_depth`` so that long cycles do not build large, unused strings.
    If any rooted chain is deeper, the rooted nodes are traversed again without that cap.
    """
    traversal = _traverse_ancestors(
        nodes.select(*NODE_KEY, "parent", label.alias("label")), separator, usual_depth
    )
    is_rooted = F.col("walk.status") == "rooted"
    chains = traversal.frame
    if traversal.figures["deepest"] > usual_depth:
        rooted = _traverse_ancestors(
            chains.filter(is_rooted).drop("walk"),
            separator,
            traversal.figures["deepest"],
        )
        chains = rooted.frame.unionByName(chains.filter(~is_rooted))
    hierarchy_cols = {
        "top": F.col("walk.top"),
        "depth": F.col("walk.length") - 1,
        "route": F.col("walk.route"),
    }
    return chains.select(
        *NODE_KEY,
        "walk.status",
        *(F.when(is_rooted, expr).alias(name) for name, expr in hierarchy_cols.items()),
    )


def _traverse_ancestors(
    nodes: DataFrame, separator: str, max_route_length: int
) -> MaterializedFrame:
    """Return the nodes with their completed ``walk``, and the longest rooted walk's length as the ``deepest`` metric."""
    initial_walk = F.struct(
        F.when(F.col("parent").isNull(), "rooted").alias("status"),
        F.col("parent").alias("next"),
        F.col("id").alias("top"),
        F.col("id").alias("least"),
        F.lit(1).cast("bigint").alias("length"),
        F.col("label").alias("route"),
    )
    walks = nodes.withColumn("walk", initial_walk)
    status = F.col("walk.status")
    is_unresolved = status.isNull()
    max_length = F.zeroifnull(F.max(F.when(status == "rooted", F.col("walk.length"))))
    extended_walk = _extend_walk(
        F.col("walk"), F.col("ahead"), separator, max_route_length
    ).alias("walk")
    # Walks that have just finished join on their own id to avoid skew from a shared join key.
    join_key = F.when(is_unresolved, F.col("walk.next")).otherwise(F.col("id"))
    while True:
        materialized = materialize_with_metrics(
            walks, "walks", open=F.count_if(is_unresolved), deepest=max_length
        )
        if not materialized.figures["open"]:
            return materialized
        ancestor_walks = materialized.frame.select(*NODE_KEY, "walk").toDF(
            "site", "via", "ahead"
        )
        active_walks = materialized.frame.filter(is_unresolved)
        for _ in range(HOPS_PER_PASS):
            joined = active_walks.withColumn("via", join_key).join(
                ancestor_walks, ["site", "via"], "left"
            )
            active_walks = joined.select(*nodes.columns, extended_walk)
        walks = active_walks.unionByName(materialized.frame.filter(~is_unresolved))


def _extend_walk(
    walk: Column, ancestor_walk: Column, separator: str, max_route_length: int
) -> Column:
    """Extend an unresolved walk with the walk of its next ancestor."""
    # The two segments share a minimum id only if that node is visited twice, which indicates a cycle.
    has_cycle = walk["least"] == ancestor_walk["least"]
    length = walk["length"] + ancestor_walk["length"]
    extended = F.struct(
        F.when(has_cycle, "loop").otherwise(ancestor_walk["status"]).alias("status"),
        ancestor_walk["next"].alias("next"),
        ancestor_walk["top"].alias("top"),
        F.least(walk["least"], ancestor_walk["least"]).alias("least"),
        length.alias("length"),
        F.when(
            length <= max_route_length,
            F.concat(ancestor_walk["route"], F.lit(separator), walk["route"]),
        ).alias("route"),
    )
    orphaned = walk.withField("status", F.lit("orphan"))
    return (
        F.when(walk["status"].isNotNull(), walk)
        .when(ancestor_walk.isNull(), orphaned)
        .otherwise(extended)
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each of the ``measures`` over every node and its descendants, counting each node once.

    Sums propagate upwards until every chain has ended or is known to reach a cycle. A node on a cycle
    is an ancestor of every node that reaches it, so it gets their total instead of its propagated sum.
    ``nodes`` is read twice.
    """
    initial_state = {
        "jump": F.col("parent"),
        "least": F.col("id"),
        "loop": F.lit(None).cast(nodes.schema["id"].dataType),
    }
    sums = nodes.withColumns(initial_state).select(*NODE_KEY, *initial_state, *measures)
    while True:
        sums, metrics = materialize_with_metrics(
            sums, "subtrees", open=F.count("jump") - F.count("loop")
        )
        if not metrics["open"]:
            break
        sums = _propagate_to_ancestors(sums, measures)

    cyclic_chains = sums.filter(F.col("loop").isNotNull())
    cycle_nodes = cyclic_chains.select(
        "site", F.col("jump").alias("id"), "loop"
    ).distinct()
    grouped_by_cycle = nodes.join(
        cyclic_chains.select(*NODE_KEY, "loop"), NODE_KEY
    ).groupBy("site", "loop")
    cycle_totals = materialize_lookup(
        grouped_by_cycle.agg(*(F.sum(measure).alias(measure) for measure in measures)),
        "loop-totals",
    )
    non_cycle_totals = sums.join(cycle_nodes, NODE_KEY, "left_anti").select(
        *NODE_KEY, *measures
    )
    return non_cycle_totals.unionByName(
        cycle_nodes.join(cycle_totals, ["site", "loop"]).drop("loop")
    )


def _propagate_to_ancestors(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pass of :func:`subtree_totals`.

    Invariant: each node holds the sums of all nodes fewer than k levels below it, ``jump`` points k levels
    up, and ``least`` is the minimum id along that path. Propagating the sums to the next three jump
    targets extends the invariant to 4k.
    """
    jump_cols = [f"stop{hop}" for hop in range(HOPS_PER_PASS + 1)]
    min_id_cols = [f"least{hop}" for hop in range(HOPS_PER_PASS)]
    has_jump = F.col("jump").isNotNull()
    with_ancestors = sums.filter(has_jump).withColumnRenamed("jump", jump_cols[0])
    for jump_col, next_jump_col, min_id_col in zip(
        jump_cols, jump_cols[1:], min_id_cols
    ):
        jump_lookup = (
            sums.filter(has_jump)
            .select(*NODE_KEY, "jump", "least")
            .toDF("site", jump_col, next_jump_col, min_id_col)
        )
        with_ancestors = with_ancestors.join(jump_lookup, ["site", jump_col], "left")
    with_ancestors = with_ancestors.unionByName(
        sums.filter(~has_jump), allowMissingColumns=True
    )

    # Two segments share a minimum id only if that node is visited twice, making it the minimum id of a cycle.
    cycle_id = F.when(
        F.col(min_id_cols[-2]) == F.col(min_id_cols[-1]), F.col(min_id_cols[-1])
    )
    next_state = {
        "jump": F.col(jump_cols[-1]),
        "least": F.least("least", *min_id_cols),
        "loop": cycle_id,
    }
    target_ids = F.posexplode(F.array_compact(F.array("id", *jump_cols[:-1]))).alias(
        "hop", "id"
    )
    contributions = with_ancestors.withColumns(next_state).select(
        "site", target_ids, *next_state, *measures
    )
    totals = contributions.groupBy(NODE_KEY).agg(
        *(
            F.max(F.when(F.col("hop") == 0, F.col(name))).alias(name)
            for name in next_state
        ),
        *(F.try_sum(measure).alias(measure) for measure in measures),
    )
    # Drop missing parents, which receive contributions but have no node row of their own.
    return totals.filter(F.col("least").isNotNull())
