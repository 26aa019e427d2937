"""Traversal of parent chains of any depth, where each node has at most one parent and cycles are possible.

Each iteration doubles the distance every node's pointer spans (pointer jumping), so a chain of a million
edges takes twenty self-joins, and the tables never hold more than one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import get_hot_group_threshold, salted_join
from meterflow.session import IterativeMaterializer, materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve the parent chains in `edges` (node, parent, weight). An edge to an unknown node ends a chain.

    Returns for each node the `root` of its chain and its `depth`, both null if the chain reaches a cycle,
    and the count (`members`) and total `weight` of the node and all its descendants.
    """
    known_nodes = edges.select(
        F.col("node").alias("parent"), F.col("node").alias("ahead")
    )
    # After k iterations, `ahead` is the ancestor 2^k hops away, or null if the chain ends sooner. `root` and
    # `depth` describe the farthest node before that one, `lowest` is the minimum node up to there, and
    # `members` and `weight` cover the nodes that reach this one in fewer than 2^k hops.
    state = salted_join(edges, known_nodes, ["parent"]).select(
        "node",
        "ahead",
        F.col("node").alias("root"),
        F.lit(0).cast("long").alias("depth"),
        F.col("node").alias("lowest"),
        F.lit(True).alias("lowered"),
        F.lit(1).cast("long").alias("members"),
        "weight",
    )
    convergence_metrics = (
        F.count("*"),
        F.count_distinct("ahead"),
        F.bool_or("lowered"),
    )
    previous_target_count = None
    materializer = IterativeMaterializer("chains")
    while True:
        state = materializer.store(state)
        unresolved = state.filter(F.col("ahead").isNotNull())
        unresolved_count, target_count, min_changed = unresolved.agg(
            *convergence_metrics
        ).first()
        if target_count == 0:
            return state.select("node", "root", "depth", "members", "weight")
        # Once the set of pointer targets stops shrinking, it contains exactly the nodes on cycles.
        if target_count == previous_target_count and not min_changed:
            return _resolve_cycles(state, edges)
        state = _apply_pointer_jumping(
            state,
            may_be_hot=unresolved_count > get_hot_group_threshold(edges.sparkSession),
        )
        previous_target_count = target_count


def _apply_pointer_jumping(state: DataFrame, may_be_hot: bool) -> DataFrame:
    unresolved = state.filter(F.col("ahead").isNotNull())
    targets = state.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "root", "depth", "lowest").alias("onward"),
    )
    joined = (
        salted_join(unresolved, targets, ["ahead"], "inner")
        if may_be_hot
        else unresolved.join(targets, "ahead")
    )
    advanced = joined.withColumns(
        {
            "ahead": F.col("onward.ahead"),
            "root": F.col("onward.root"),
            "depth": F.col("depth") + 1 + F.col("onward.depth"),
            "lowest": F.least("lowest", "onward.lowest"),
            "lowered": F.col("onward.lowest") < F.col("lowest"),
        }
    )
    descendant_totals = unresolved.groupBy(F.col("ahead").alias("node")).agg(
        F.sum("members").alias("more_members"), F.sum("weight").alias("more_weight")
    )
    return (
        advanced.drop("onward")
        .unionByName(state.filter(F.col("ahead").isNull()))
        .join(descendant_totals, "node", "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"more_{name}")
                for name in ("members", "weight")
            }
        )
        .select(*state.columns)
    )


def _resolve_cycles(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Correct the overcounted totals of cycle nodes by counting each node that reaches the cycle exactly once."""
    unresolved = (
        state.filter(F.col("ahead").isNotNull())
        .select("node", "ahead")
        .join(edges, "node")
    )
    cycle_nodes = (
        unresolved.groupBy(F.col("ahead").alias("node"))
        .agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
        .join(state.select("node", "lowest"), "node")
    )
    cycle_nodes = materialize(cycle_nodes, "loops")
    cycle_totals = cycle_nodes.groupBy("lowest").agg(
        F.sum("members").alias("loop_members"), F.sum("weight").alias("loop_weight")
    )
    cycle_node_totals = salted_join(
        cycle_nodes.select("node", "lowest"), cycle_totals, ["lowest"]
    ).drop("lowest")
    has_root = F.col("ahead").isNull()
    return state.join(cycle_node_totals, "node", "left").select(
        "node",
        F.when(has_root, F.col("root")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
        F.coalesce("loop_members", "members").alias("members"),
        F.coalesce("loop_weight", "weight").alias("weight"),
    )
