"""PageRank with a proven bound on each node's relative error.

Ranks are proportional to the solution of ``x = 1 + damping * inflow(x)``. If no score changes by more
than ``e`` in one iteration of that update, every score has a relative error of at most ``e``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.skew import HotKeys, salted_lookup_join
from tarnflow.operators.transforms import union_all
from tarnflow.session import get_shuffle_partitions, clone_session
from tarnflow.storage import Snapshot, cached, materialize, snapshot

_STEPS_PER_PASS = 10
_EXTRAPOLATION_STEPS = 5
_EDGES_PER_TASK = 100_000

# A node's scores over the last steps of a pass, oldest first, and the deltas between them.
_SCORE_COLUMNS = [
    *(f"score_{steps}_before" for steps in range(_EXTRAPOLATION_STEPS, 0, -1)),
    "score",
]
_SCORE_DELTA_EXPRS = [
    f"({after} - {before})" for before, after in pairwise(_SCORE_COLUMNS)
]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``in_degree`` and ``rank`` for each node ``id``, given distinct ``source`` to ``target`` edges.

    Dangling nodes distribute their rank across all nodes. Ranks sum to 1, and each is within
    the relative ``tolerance`` of the exact solution.
    """
    edges_snapshot = snapshot(edges.select("source", "target"))
    edges = edges_snapshot.rows
    endpoints = edges.selectExpr(
        "stack(2, source, false, target, true) AS (id, is_target)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.count_if("is_target").alias("in_degree")
    )
    # Materialize the generated node IDs before use so that a task retry cannot change them.
    nodes = materialize(degrees.withColumn("node", F.monotonically_increasing_id()))
    source_nodes = nodes.selectExpr(
        "id AS source", "node", f"try_divide({damping}d, degree - in_degree) AS share"
    )
    target_nodes = nodes.selectExpr("id AS target", "node AS receiver")
    indexed_edges = salted_lookup_join(
        salted_lookup_join(edges, source_nodes, "source"),
        target_nodes,
        "target",
        like=edges,
    )
    # A self-loop with a null share carries each node's previous scores through the join.
    links = union_all(
        [
            indexed_edges.select("node", "receiver", "share"),
            nodes.selectExpr("node", "node AS receiver"),
        ]
    )
    links_snapshot = edges_snapshot.replaced_by(links, count=F.count("*"))
    scores = _iterate_until_converged(
        links_snapshot, largest_move=tolerance / (2 + tolerance)
    )
    links_snapshot.folder.discard()
    rank = F.col("score") / F.lit(scores.metrics["total"])
    return nodes.join(scores.rows_in(nodes.sparkSession), "node").select(
        "id", "in_degree", rank.alias("rank")
    )


def _iterate_until_converged(links_snapshot: Snapshot, largest_move: float) -> Snapshot:
    """Run multi-step passes until convergence. The links stay partitioned, so a step shuffles only scores.

    Each pass starts from the combination of the previous pass's iterates that minimizes the residual (reduced
    rank extrapolation). If that stops helping, fall back to plain iteration, which always converges.
    """
    spark = links_snapshot.rows.sparkSession
    num_partitions = min(
        links_snapshot.metrics["count"] // _EDGES_PER_TASK + 1,
        get_shuffle_partitions(spark),
    )
    # Every step has the same, known size, so adaptive query execution would only add overhead.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    links = links_snapshot.rows_in(clone_session(spark, static_plan_conf))
    hot_keys = HotKeys.find(links, ["node"])
    join_keys = ["node", "piece"] if hot_keys else ["node"]

    with cached(
        (hot_keys.scatter(links, ["node"], "piece") if hot_keys else links).repartition(
            *join_keys
        )
    ) as partitioned_links:

        def run_pass(scores: DataFrame, initial_score: Column) -> DataFrame:
            scores = scores.select("node", initial_score.alias("score"))
            for steps_left in reversed(range(_STEPS_PER_PASS)):
                source_scores = (
                    hot_keys.replicate(scores, ["node"], "piece")
                    if hot_keys
                    else scores
                )
                scores = _aggregate_contributions(
                    partitioned_links.join(
                        source_scores.hint("shuffle_hash"), join_keys
                    ),
                    remembered=_SCORE_COLUMNS[steps_left:],
                )
            return scores

        state = snapshot(
            run_pass(links.filter("share IS NULL").select("node"), F.lit(1.0)),
            **_build_convergence_metrics(),
        )
        use_extrapolation = True
        while state.metrics["largest_move"] > largest_move:
            initial_score = (
                _extrapolate_scores(state.metrics["products"])
                if use_extrapolation
                else F.col("score")
            )
            previous_residual = state.metrics["moved"]
            state = state.replaced_by(
                run_pass(state.rows, initial_score), **_build_convergence_metrics()
            )
            use_extrapolation = (
                use_extrapolation and state.metrics["moved"] < previous_residual / 2
            )
    return state


def _aggregate_contributions(
    contributions: DataFrame, remembered: Sequence[str]
) -> DataFrame:
    history_exprs = [
        f"sum(if(share IS NULL, {after}, 0)) AS {before}"
        for before, after in pairwise(remembered)
    ]
    score_expr = "sum(coalesce(share * score, 1)) AS score"
    return contributions.groupBy(F.expr("receiver AS node")).agg(
        *map(F.expr, [*history_exprs, score_expr])
    )


def _build_convergence_metrics() -> dict[str, Column]:
    dot_products = ", ".join(
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement(_SCORE_DELTA_EXPRS, 2)
    )
    return {
        "total": F.sum("score"),
        "largest_move": F.expr(f"zeroifnull(max(abs({_SCORE_DELTA_EXPRS[-1]})))"),
        "moved": F.expr(f"sum(abs({_SCORE_DELTA_EXPRS[-1]}))"),
        "products": F.expr(f"array({dot_products})"),
    }


def _extrapolate_scores(dot_products: Sequence[float]) -> Column:
    upper = np.zeros((_EXTRAPOLATION_STEPS, _EXTRAPOLATION_STEPS))
    upper[np.triu_indices(_EXTRAPOLATION_STEPS)] = dot_products
    # The deltas are nearly collinear; regularize the diagonal to keep the Gram matrix invertible.
    gram = upper + upper.T - np.diag(np.diag(upper)) * (1 - 1e-10)
    weights = np.linalg.solve(gram, np.ones(_EXTRAPOLATION_STEPS))
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(_SCORE_COLUMNS[1:], weights / weights.sum())
    )
