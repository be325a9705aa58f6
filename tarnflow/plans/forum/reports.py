"""Reports, graphs and models over the forum topics. Each decodes only the fields that it uses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.analytics import forum, models, replies, sketches
from tarnflow.functions.dates import utc_day, week_start
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.channels import Channel
from tarnflow.sources.forum import get_latest_versions, author_or_null
from tarnflow.tables.folders import write_parquet

FLAIR_CUTOFF = datetime(2024, 4, 8, tzinfo=timezone.utc)
HOT_KEY_MIN_SHARE = 0.005


def community_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, comments and active authors per community and day."""
    dataset = Dataset(spark, data_dir)
    return forum.daily_activity(
        get_latest_versions(dataset.posts, "author", "created_utc"),
        get_latest_versions(
            dataset.comments, "author", "created_utc", "score", "controversiality"
        ),
    )


def top_posts_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts per community and week."""
    posts = Dataset(spark, data_dir).posts
    return forum.top_posts(
        get_latest_versions(
            posts, "title", "author", "score", "created_utc", "removed", "spam"
        )
    )


def thread_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure comment volume and response time for each post."""
    dataset = Dataset(spark, data_dir)
    return forum.thread_engagement(
        get_latest_versions(dataset.posts, "created_utc", "num_comments"),
        get_latest_versions(
            dataset.comments, "link_id", "parent_id", "author", "created_utc"
        ),
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's posts and comments across communities."""
    dataset = Dataset(spark, data_dir)
    fields = ("author", "score", "created_utc")
    return forum.author_profiles(
        get_latest_versions(dataset.posts, *fields),
        get_latest_versions(dataset.comments, *fields),
    )


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure commenter overlap between communities."""
    return forum.community_overlap(
        get_latest_versions(Dataset(spark, data_dir).comments, "author")
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each community's new commenters."""
    return forum.author_retention(
        get_latest_versions(Dataset(spark, data_dir).comments, "author", "created_utc")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words or ticker symbols whose usage grew most each day."""
    return forum.trending_terms(
        get_latest_versions(Dataset(spark, data_dir).comments, "body", "created_utc")
    )


def comment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of edits, deletions and score changes that upserts overwrite."""
    return forum.comment_revisions(
        Dataset(spark, data_dir).comments.only("subreddit", "body", "score").read()
    )


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's depth and top-level ancestor."""
    return replies.comment_depths(_build_reply_tree(spark, data_dir))


def comment_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each comment's subtree, including replies at any depth."""
    return replies.comment_subtree_sizes(_build_reply_tree(spark, data_dir, "score"))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by influence in the reply graph."""
    return replies.author_rank(_build_reply_tree(spark, data_dir, "author"))


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors linked by mutual replies."""
    return replies.mutual_reply_components(_build_reply_tree(spark, data_dir, "author"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distinct-count sketch of commenters per community and week, and merge them into all subtotals."""
    dataset = Dataset(spark, data_dir)
    group_columns = ["subreddit", "week_start"]
    week = week_start(utc_day(F.unix_seconds("kafka_timestamp"))).alias("week_start")
    comments = (
        _read_all_comment_records(dataset, "subreddit", "author")
        .select("subreddit", week, author_or_null())
        .dropna()
    )
    weekly_sketches = sketches.distinct_sketches(comments, group_columns, "author")
    output_dir = dataset.lake.output("author_sketches")
    write_parquet(weekly_sketches, output_dir)
    return sketches.distinct_counts(
        output_dir.read_parquet(weekly_sketches.schema), group_columns
    ).toDF(*group_columns, "messages", "authors")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the communities, threads and authors that each account for at least 0.5% of comment traffic."""
    fields = ("subreddit", "link_id", "author")
    return sketches.frequent_values(
        _read_all_comment_records(Dataset(spark, data_dir), *fields),
        fields,
        HOT_KEY_MIN_SHARE,
    )


def predict_post_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a flair for every post from 8 April 2024 onward, using a model trained on earlier posts."""
    posts = get_latest_versions(
        Dataset(spark, data_dir).posts,
        "title",
        "selftext",
        "link_flair_text",
        "created_utc",
    )
    return models.predict_flair(posts, FLAIR_CUTOFF)


def _build_reply_tree(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read comments deduplicated by id alone, since parent references do not include a community."""
    return get_latest_versions(
        Dataset(spark, data_dir).comments, "parent_id", *fields, identity=["id"]
    )


def _read_all_comment_records(dataset: Dataset, *fields: str) -> DataFrame:
    """Read every decodable comment message, including those without an id."""
    return Channel(dataset.comments.topic, dataset.comments.format).only(*fields).read()
