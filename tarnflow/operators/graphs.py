"""Forest and graph algorithms on DataFrames.

Every algorithm checkpoints its state to shared storage after each iteration, which truncates the
lineage and limits the cost of a lost executor to one re-read. The forest algorithms use pointer
jumping and so need about log2(depth) iterations. A node's neighbours are never collected into one row.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.skew import salted_lookup_join
from tarnflow.operators.transforms import union_all
from tarnflow.storage import Snapshot, materialize, snapshot


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root by following ``parent`` to the last node that exists.

    Returns ``id``, the root's id as ``end``, and the distance to it as ``steps``. The last two are
    null if the path leads into a cycle.
    """
    initial_paths = salted_lookup_join(
        nodes, nodes.selectExpr("id AS parent", "id AS known_parent"), "parent", "left"
    ).selectExpr(
        "id",
        "coalesce(known_parent, id) AS end",
        "if(known_parent IS NULL, 0L, 1L) AS steps",
        "known_parent IS NULL AS is_final",
    )
    unresolved_count = F.count_if(~F.col("is_final"))
    snapshots = [snapshot(initial_paths, open=unresolved_count)]
    while _is_converging(snapshots):
        unresolved = snapshots[-1].rows.filter("NOT is_final")
        all_paths = union_all(
            [unresolved, *(state.rows.filter("is_final") for state in snapshots)]
        )
        ancestors = all_paths.selectExpr(
            "id AS end", "struct(end, steps, is_final) AS ahead"
        )
        joined = salted_lookup_join(unresolved, ancestors, "end")
        extended_paths = joined.selectExpr(
            "id", "ahead.end", "steps + ahead.steps AS steps", "ahead.is_final"
        )
        snapshots.append(snapshot(extended_paths, open=unresolved_count))
    rootless_ids = snapshots[-1].rows.filter("NOT is_final").select("id")
    return union_all(
        [
            *(state.rows.filter("is_final").drop("is_final") for state in snapshots),
            rootless_ids,
        ]
    )


def compute_subtree_sums(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum ``weight_cols`` over each ``id`` and all its descendants, as defined by ``parent``.

    Each node is counted once, even in a cycle. All members of a cycle get the sums of the whole component.
    """
    nodes = materialize(nodes.select("id", "parent", *weight_cols))
    sums, unresolved = _propagate_subtree_sums(nodes, weight_cols)
    if unresolved is None:
        return sums
    rootless_nodes = materialize(nodes.join(unresolved.rows, "id", "left_semi"))
    cycle_members = _find_cycle_members(rootless_nodes, unresolved.metrics["open"])
    acyclic_nodes = rootless_nodes.join(cycle_members, "id", "left").withColumn(
        "parent", F.when(F.isnull("cycle"), F.col("parent"))
    )
    acyclic_sums, _ = _propagate_subtree_sums(
        materialize(acyclic_nodes.drop("cycle")), weight_cols
    )
    component_sums = _sum_by_key(
        acyclic_sums.join(cycle_members, "id"), "cycle", weight_cols
    )
    return union_all(
        [
            sums.join(rootless_nodes, "id", "left_anti"),
            acyclic_sums.join(cycle_members, "id", "left_anti"),
            salted_lookup_join(cycle_members, component_sums, "cycle").drop("cycle"),
        ]
    )


def _propagate_subtree_sums(
    nodes: DataFrame, weight_cols: Sequence[str]
) -> tuple[DataFrame, Snapshot | None]:
    """Return a forest's subtree sums and a snapshot of the nodes, if any, whose paths lead into a cycle.

    In iteration k, each node holds the sums of its first 2^k levels and sends them to its 2^k-th ancestor.
    """

    def send_to_parent(df: DataFrame) -> DataFrame:
        return df.select(F.col("parent").alias("id"), *weight_cols)

    snapshots = [snapshot(nodes.filter("parent IS NOT NULL"), open=F.count("*"))]
    while _is_converging(snapshots):
        active_nodes = snapshots[-1].rows
        ancestors = active_nodes.selectExpr("id AS parent", "parent AS further")
        reparented = salted_lookup_join(active_nodes, ancestors, "parent").select(
            "id", F.col("further").alias("parent"), *weight_cols
        )
        grouped = union_all([reparented, send_to_parent(active_nodes)]).groupBy("id")
        merged = grouped.agg(
            F.max("parent").alias("parent"),
            *(F.sum(name).alias(name) for name in weight_cols),
        )
        snapshots.append(
            snapshot(merged.filter("parent IS NOT NULL"), open=F.count("*"))
        )
    node_weights = nodes.select("id", *weight_cols, F.lit(1).alias("_own"))
    contributions = union_all(
        [node_weights, *(send_to_parent(state.rows) for state in snapshots)]
    )
    sums = (
        _sum_by_key(contributions, "id", [*weight_cols, "_own"])
        .filter("_own = 1")
        .drop("_own")
    )
    return sums, snapshots[-1] if snapshots[-1].metrics["open"] else None


def _find_cycle_members(rootless_nodes: DataFrame, node_count: int) -> DataFrame:
    """Return the nodes that lie on a cycle, with that cycle's minimum id as ``cycle``.

    After ``node_count`` or more steps, every path has entered its cycle and each member has visited all others.
    """
    state = snapshot(rootless_nodes.select("id", "parent", F.col("id").alias("cycle")))
    for _ in range(node_count.bit_length()):
        ancestors = state.rows.selectExpr(
            "id AS parent", "struct(parent, cycle) AS ahead"
        )
        joined = salted_lookup_join(state.rows, ancestors, "parent")
        state = state.replaced_by(
            joined.selectExpr(
                "id", "ahead.parent", "least(cycle, ahead.cycle) AS cycle"
            )
        )
    member_ids = state.rows.select(F.col("parent").alias("id")).distinct()
    return materialize(state.rows.join(member_ids, "id").select("id", "cycle"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` on an undirected edge ``a``-``b`` with the minimum id of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long paths.
    """
    edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    state = snapshot(edges.distinct())
    unchanged_steps = 0
    for step in itertools.cycle([_small_star, _large_star]):
        state = state.replaced_by(step(state.rows), moved=F.count_if("is_moved"))
        unchanged_steps = 0 if state.metrics["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    roots = state.rows.selectExpr("low AS id", "low AS component").distinct()
    return state.rows.selectExpr("high AS id", "low AS component").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` endpoint to the minimum neighbour of its ``low`` endpoint."""
    joined = salted_lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS is_moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    joined = salted_lookup_join(edges, _get_min_neighbours(edges), "high")
    new_edges = joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low != least AS is_moved"
    )
    return new_edges.groupBy("high", "low").agg(F.max("is_moved").alias("is_moved"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _sum_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in columns))


def _is_converging(snapshots: list[Snapshot]) -> bool:
    """Return whether unresolved paths remain and their count is still decreasing.

    If an iteration resolves no path, all remaining paths lead into cycles.
    """
    counts = [state.metrics["open"] for state in snapshots[-2:]]
    return counts[-1] > 0 and (len(counts) == 1 or counts[1] < counts[0])
