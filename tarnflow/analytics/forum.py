"""Forum reports. ``posts`` and ``comments`` hold one current row per community and id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.dates import utc_day, week_start
from tarnflow.operators.codec import MESSAGE_ID_COLUMNS, MESSAGE_ORDER_COLUMNS
from tarnflow.operators.ordered import last_before, with_running
from tarnflow.operators.transforms import top_n_per_group, union_all
from tarnflow.sources.forum import (
    DELETED,
    FORUM_TABLE_SPEC,
    POST_PREFIX,
    strip_id_prefix,
    author_or_null,
)
from tarnflow.storage import materialize

# A term is a maximal sequence of three or more Unicode letters or digits.
_TERM_PATTERN = r"[\p{L}\p{Nd}]{3,}"


def _created_day() -> Column:
    return utc_day(F.col("created_utc"))


def _union_posts_and_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return union_all(
        [
            posts.withColumn("is_post", F.lit(True)),
            comments.withColumn("is_post", F.lit(False)),
        ]
    )


def daily_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count posts, comments and distinct known authors per community and UTC creation date."""
    is_comment = ~F.col("is_post")
    activity_df = (
        _union_posts_and_comments(posts, comments)
        .withColumn("activity_day", _created_day())
        .dropna(subset="activity_day")
    )
    controversial_count = F.count_if(is_comment & (F.col("controversiality") > 0))
    return activity_df.groupBy("subreddit", "activity_day").agg(
        F.count_if("is_post").alias("posts"),
        F.count_if(is_comment).alias("comments"),
        F.count_distinct(author_or_null()).alias("active_authors"),
        F.sum(F.zeroifnull(F.when(is_comment, F.col("score")))).alias("comment_score"),
        F.try_divide(controversial_count, F.count_if(is_comment)).alias(
            "controversial_share"
        ),
    )


def top_posts(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` posts by score per community and week, excluding removed posts and spam."""
    visible_df = posts.filter("removed IS NOT TRUE AND spam IS NOT TRUE")
    dated_df = visible_df.withColumn("week_start", week_start(_created_day()))
    group_cols = ["subreddit", "week_start"]
    top_df = top_n_per_group(
        dated_df.dropna(subset=["score", "week_start"]),
        group_cols,
        [F.desc("score"), "id"],
        top_n,
    )
    return top_df.select(*group_cols, "place", "id", "title", "author", "score")


def thread_engagement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute comment counts and time to first reply per post. Comments are aggregated before the join."""
    thread_stats_df = comments.groupBy(
        strip_id_prefix("link_id", POST_PREFIX).alias("id")
    ).agg(
        F.count("*").alias("comments"),
        F.count_distinct(author_or_null()).alias("commenters"),
        F.count_if(F.col("parent_id") == F.col("link_id")).alias("top_level"),
        F.min("created_utc").alias("first_reply"),
    )
    count_cols = ["comments", "commenters", "top_level"]
    return (
        posts.join(thread_stats_df, "id", "left")
        .fillna(0, count_cols)
        .select(
            "subreddit",
            "id",
            *count_cols,
            F.try_subtract("first_reply", "created_utc").alias("first_reply_seconds"),
            F.try_subtract("num_comments", "comments").alias("uncaptured"),
        )
    )


def author_profiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each known author's activity totals and the community in which they are most active."""
    activity_df = _union_posts_and_comments(posts, comments).filter(
        author_or_null().isNotNull()
    )
    community_stats_df = activity_df.groupBy("author", "subreddit").agg(
        F.count_if("is_post").alias("posts"),
        F.count_if(~F.col("is_post")).alias("comments"),
        F.sum(F.zeroifnull("score")).alias("total_score"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
    )
    sort_key = F.when(
        F.isnotnull("subreddit"),
        F.struct(-F.col("posts") - F.col("comments"), "subreddit"),
    )
    return community_stats_df.groupBy("author").agg(
        *(F.sum(name).alias(name) for name in ("posts", "comments", "total_score")),
        F.count("subreddit").alias("communities"),
        F.min(sort_key)["subreddit"].alias("home_community"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
    )


def community_overlap(comments: DataFrame) -> DataFrame:
    """Compute the shared commenter count and Jaccard similarity for each pair of communities.

    Authors are grouped by their set of communities before pairs are generated, so that step scales
    with the number of communities rather than comment volume. Self-pairs provide each community's
    member count.
    """
    members_df = comments.select(author_or_null(), "subreddit").dropna()
    community_sets_df = members_df.groupBy("author").agg(
        F.sort_array(F.collect_set("subreddit")).alias("communities")
    )
    pairs_df = (
        community_sets_df.groupBy("communities")
        .count()
        .select("*", F.posexplode("communities").alias("position", "community_a"))
        .withColumn(
            "community_b",
            F.explode(F.expr("slice(communities, position + 1, size(communities))")),
        )
        .groupBy("community_a", "community_b")
        .agg(F.sum("count").alias("shared"))
    )
    member_count = F.max(
        F.when(F.col("community_a") == F.col("community_b"), F.col("shared"))
    )
    overlap_df = pairs_df.withColumns(
        {
            f"members_{side}": member_count.over(
                Window.partitionBy(f"community_{side}")
            )
            for side in "ab"
        }
    )
    return overlap_df.filter("community_a < community_b").selectExpr(
        "* EXCEPT (shared)",
        "shared",
        "shared / (members_a + members_b - shared) AS jaccard",
    )


def author_retention(comments: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping authors by the week of their first comment in each community."""
    activity_df = comments.select(
        "subreddit", author_or_null(), week_start(_created_day()).alias("week")
    ).dropna()
    active_weeks_df = activity_df.groupBy("subreddit", "author").agg(
        F.collect_set("week").alias("weeks")
    )
    counts_df = (
        active_weeks_df.select(
            "subreddit",
            F.array_min("weeks").alias("cohort_week"),
            F.explode("weeks").alias("week"),
        )
        .groupBy(
            "subreddit",
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active"))
    )
    cohorts_df = counts_df.withColumn(
        "cohort_size",
        F.max("active").over(Window.partitionBy("subreddit", "cohort_week")),
    )
    return cohorts_df.withColumn("retention", F.col("active") / F.col("cohort_size"))


def trending_terms(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` terms by day-over-day increase in comment count, excluding the first day."""
    bodies_df = comments.select(_created_day().alias("trend_day"), "body").dropna()
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("body"), F.lit(_TERM_PATTERN), 0)
    )
    # explode_outer emits a null term for comments with no terms, so they still count when finding the first day.
    mentions_df = bodies_df.select("trend_day", F.explode_outer(terms).alias("term"))
    daily_df = materialize(
        mentions_df.groupBy("trend_day", "term").agg(F.count("*").alias("mentions"))
    )
    prev_day_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("trend_day"))
        .rangeBetween(-1, -1)
    )
    deltas_df = daily_df.dropna().withColumn(
        "rise",
        F.col("mentions") - F.zeroifnull(F.sum("mentions").over(prev_day_window)),
    )
    rising_df = deltas_df.filter(
        (F.col("rise") > 0)
        & (F.col("trend_day") > daily_df.agg(F.min("trend_day")).scalar())
    )
    top_df = top_n_per_group(rising_df, ["trend_day"], [F.desc("rise"), "term"], top_n)
    return top_df.select("trend_day", "place", "term", "mentions", "rise")


def comment_revisions(messages: DataFrame) -> DataFrame:
    """Report the edit count, deletion status and score change for each comment with multiple messages.

    Bodies are compared by SHA-256 digest to avoid shuffling their text.
    """
    key_cols = FORUM_TABLE_SPEC.identity
    body_digest = F.struct(F.unhex(F.sha2("body", 256)).alias("digest")).alias("body")
    is_deleted = F.col("body").eqNullSafe(DELETED).alias("is_deleted")
    versions_df = materialize(
        messages.select(
            *key_cols, *MESSAGE_ORDER_COLUMNS, "score", is_deleted, body_digest
        )
    )
    lagged_df = with_running(
        versions_df,
        key_cols,
        MESSAGE_ORDER_COLUMNS,
        previous=last_before(F.col("body")),
    )
    version = F.struct(*MESSAGE_ORDER_COLUMNS, "score", "is_deleted")
    revision_stats_df = lagged_df.groupBy(*key_cols).agg(
        F.count("*").alias("messages"),
        F.count_if((F.col("body") != F.col("previous")) & ~F.col("is_deleted")).alias(
            "edits"
        ),
        F.max(version)["is_deleted"].alias("is_deleted"),
        F.try_subtract(F.max(version)["score"], F.min(version)["score"]).alias(
            "score_change"
        ),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    return revision_stats_df.filter("messages > 1")


def flatten_preview_attributes(messages: DataFrame) -> DataFrame:
    """Flatten each post message's nested ``preview`` into one row per leaf attribute."""
    key_cols = [*MESSAGE_ID_COLUMNS, "id", "section"]
    return (
        messages.select(
            *key_cols[:-1], F.explode("preview").alias("section", "entries")
        )
        .select(*key_cols, F.posexplode("entries").alias("entry_no", "entry"))
        .select(
            *key_cols, "entry_no", F.explode("entry").alias("rendition", "attributes")
        )
        .select(
            *key_cols,
            "entry_no",
            "rendition",
            F.explode("attributes").alias("attribute", "attribute_value"),
        )
    )


def community_summary(df: DataFrame) -> DataFrame:
    """Summarize row count, authors, total score and freshness per community in a posts or comments table."""
    return df.groupBy("subreddit").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("author").alias("authors"),
        F.sum(F.zeroifnull("score")).alias("score_sum"),
        F.max("kafka_timestamp").alias("newest"),
    )
