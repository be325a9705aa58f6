"""Analytics on comment trees and the author reply graph. ``comments`` has one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.graphs import (
    find_roots,
    connected_components,
    compute_subtree_sums,
)
from tarnflow.operators.page_rank import page_rank
from tarnflow.operators.skew import salted_lookup_join
from tarnflow.sources.forum import (
    COMMENT_PREFIX,
    POST_PREFIX,
    strip_id_prefix,
    author_or_null,
)
from tarnflow.storage import materialize


def _parent_comment_id() -> Column:
    return strip_id_prefix("parent_id", COMMENT_PREFIX).alias("parent")


def comment_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's status, plus its top-level ancestor and depth if it is ``rooted`` in a post.

    The status is ``orphan`` if the parent chain is broken and ``cycle`` if it loops.
    """
    nodes_df = materialize(
        comments.select(
            "id",
            _parent_comment_id(),
            F.col("parent_id").startswith(POST_PREFIX).alias("is_top"),
        )
    )
    roots_df = nodes_df.filter("is_top").selectExpr("id AS end", "id AS root_id")
    is_rooted = F.isnotnull("root_id")
    return salted_lookup_join(
        find_roots(nodes_df.drop("is_top")), roots_df, "end", "left"
    ).select(
        "id",
        F.when(is_rooted, "rooted")
        .when(F.isnull("end"), "cycle")
        .otherwise("orphan")
        .alias("status"),
        "root_id",
        F.when(is_rooted, F.col("steps") + 1).cast("int").alias("depth"),
    )


def comment_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Compute each comment's direct reply count, descendant count and subtree score (including its own)."""
    parent = F.nullif(_parent_comment_id(), F.col("id")).alias("parent")
    nodes_df = materialize(
        comments.select(
            "id", parent, F.lit(1).alias("size"), F.zeroifnull("score").alias("score")
        )
    )
    reply_counts_df = nodes_df.dropna().groupBy(F.col("parent").alias("id")).count()
    return (
        compute_subtree_sums(nodes_df, ["size", "score"])
        .join(reply_counts_df, "id", "left")
        .selectExpr(
            "id",
            "zeroifnull(count) AS direct_replies",
            "size - 1 AS descendants",
            "score AS subtree_score",
        )
    )


def reply_edges(comments: DataFrame) -> DataFrame:
    """Return distinct edges between known authors where ``source`` replied to ``target``, excluding self-replies."""
    authored_df = materialize(
        comments.select("id", _parent_comment_id(), author_or_null()).dropna(
            subset="author"
        )
    )
    replies_df = authored_df.selectExpr("author AS source", "parent")
    parents_df = authored_df.selectExpr("author AS target", "id AS parent")
    return (
        salted_lookup_join(replies_df, parents_df, "parent")
        .filter("source != target")
        .select("source", "target")
        .distinct()
    )


def author_rank(comments: DataFrame) -> DataFrame:
    """Compute each author's in-degree (``repliers``) and PageRank (``influence``) in the reply graph."""
    return page_rank(reply_edges(comments)).toDF("author", "repliers", "influence")


def mutual_reply_components(comments: DataFrame) -> DataFrame:
    """Find connected components of the mutual reply graph. ``circle`` is the component's minimum author name."""
    pair_cols = [
        F.least("source", "target").alias("a"),
        F.greatest("source", "target").alias("b"),
    ]
    mutual_edges_df = materialize(
        reply_edges(comments)
        .groupBy(*pair_cols)
        .count()
        .filter("count = 2")
        .drop("count")
    )
    degrees_df = (
        mutual_edges_df.select(F.explode(F.array("a", "b")).alias("author"))
        .groupBy("author")
        .count()
    )
    members_df = connected_components(mutual_edges_df).toDF("author", "circle")
    with_size_df = salted_lookup_join(
        members_df,
        members_df.groupBy("circle").agg(F.count("*").alias("circle_size")),
        "circle",
    )
    return with_size_df.join(degrees_df, "author").selectExpr(
        "author", "count AS partners", "circle", "circle_size"
    )
