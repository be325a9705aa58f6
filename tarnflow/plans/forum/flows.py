"""Routing, decoding, ingesting and maintaining forum records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.analytics import audits, drift
from tarnflow.analytics.forum import community_summary, flatten_preview_attributes
from tarnflow.jobs import forum
from tarnflow.jobs.ingest import ingest_topic
from tarnflow.operators.codec import (
    MESSAGE_ORDER_COLUMNS,
    decode_json_topic,
    decode_topic,
    flatten_envelope,
)
from tarnflow.operators.transforms import union_all
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.channels import Channel
from tarnflow.sources.forum import FORUM_TABLE_SPEC
from tarnflow.sources.topics import Topic
from tarnflow.streaming.running import Job, await_jobs
from tarnflow.streaming.sinks import DrainTrigger
from tarnflow.tables.keyed import KeyedTable

# The communities whose posts and comments are followed.
FOLLOWED_COMMUNITIES = (
    "ZorvaCoin",
    "Velbit",
    "vlb",
    "TalmoMarkets",
    "zorvabeginners",
    "KespaWallets",
    "OrbuleTokens",
    "altvelm",
    "MirdaMining",
    "Norvu_General",
)


def route_forum_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the followed communities' polled records and return the contents of both topics."""
    dataset = Dataset(spark, data_dir)
    summary_format = dataset.posts.format.only(
        "id", "subreddit", "author", "created_utc", "score"
    )
    published = decode_topic(
        union_all(topic.read() for topic in _route_feed_to_topics(dataset)),
        summary_format,
    )
    return published.selectExpr(
        "topic", "payload.*", "CAST(value AS string) AS value_json"
    )


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posts topic into a catalog table, keeping the latest version per community and id."""
    dataset = Dataset(spark, data_dir)
    return (
        _ingest(dataset, dataset.topic("posts"))
        .wait()
        .read()
        .drop("kafka_key", "preview")
    )


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comments topic into a catalog table that reflects edits and deletions."""
    dataset = Dataset(spark, data_dir)
    return (
        _ingest(dataset, dataset.topic("comments"))
        .wait()
        .read()
        .drop("kafka_key", "replies")
    )


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posts topic, then reconcile its messages against the target table and the rejected records."""
    dataset = Dataset(spark, data_dir)
    job = _ingest(dataset, dataset.topic("posts")).wait()
    return audits.reconcile_ingest(
        dataset.posts, job.read(), job.rejects(), FORUM_TABLE_SPEC.identity
    )


def append_comments_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every version of every comment in an insert-only table."""
    dataset = Dataset(spark, data_dir)
    versions = (
        _ingest(dataset, dataset.topic("comments"), operation="insert").wait().read()
    )
    return versions.select(
        *MESSAGE_ORDER_COLUMNS, "subreddit", "id", "author", "score", "body"
    )


def feed_to_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed, ingest both topics concurrently, and summarise the tables as read from the catalog."""
    dataset = Dataset(spark, data_dir)
    jobs = [_ingest(dataset, topic) for topic in _route_feed_to_topics(dataset)]
    await_jobs(*jobs)
    return union_all(
        community_summary(job.read()).select(F.lit(job.name).alias("table_name"), "*")
        for job in jobs
    )


def decode_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every post message, keeping its envelope. Malformed input yields nulls."""
    posts = Dataset(spark, data_dir).channel("posts")
    decoded = flatten_envelope(
        decode_json_topic(posts.topic.read(), posts.format.schema)
    )
    return decoded.withColumn("has_preview", F.isnotnull("preview")).drop("preview")


def flatten_post_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each post message's preview into one row per image attribute."""
    posts = Dataset(spark, data_dir).posts
    return flatten_preview_attributes(
        Channel(posts.topic, posts.format).only("id", "preview").read()
    )


def quarantine_forum_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine forum messages that cannot be ingested, with the rejection reason and raw bytes."""
    dataset = Dataset(spark, data_dir)
    table = forum.quarantine_messages(
        dataset.lake, [dataset.posts, dataset.comments], "quarantine", dataset.database
    )
    return table.read().select("topic", *MESSAGE_ORDER_COLUMNS, "reason", "raw_value")


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing and retyped fields in both forum topics, and how many values ingestion loses as a result."""
    dataset = Dataset(spark, data_dir)
    channels = map(dataset.channel, ("posts", "comments"))
    return union_all(
        drift.audit_schema_drift(channel.topic.read(), channel.format.schema)
        for channel in channels
    )


def purge_removed_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both topics as keyed tables, purge removed and spam threads, and report what was deleted."""
    dataset = Dataset(spark, data_dir)
    return forum.purge_removed_threads(
        _stored(dataset, dataset.posts), _stored(dataset, dataset.comments)
    )


def stream_hourly_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly comments per community with a streaming job and return its final output."""
    dataset = Dataset(spark, data_dir)
    return (
        forum.count_hourly_comments(
            dataset.lake, dataset.comments, "hourly_comments", trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )


def stream_comments_with_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posts in a keyed table, then enrich every comment message with a stream-static join."""
    dataset = Dataset(spark, data_dir)
    posts = _stored(dataset, dataset.posts)
    return (
        forum.enrich_comments_with_posts(
            dataset.lake,
            dataset.comments,
            posts.read(),
            "comments_with_posts",
            DrainTrigger.ONCE,
        )
        .wait()
        .read()
    )


def _route_feed_to_topics(dataset: Dataset) -> list[Topic]:
    topics = {
        "post": dataset.lake.topic("posts"),
        "comment": dataset.lake.topic("comments"),
    }
    forum.route_feed(dataset.table("forum_feed"), FOLLOWED_COMMUNITIES, topics)
    return list(topics.values())


def _ingest(dataset: Dataset, topic: Topic, operation: str = "upsert") -> Job:
    return ingest_topic(
        dataset.lake,
        topic,
        table=topic.name,
        keys="id",
        order_by="kafka_timestamp",
        schema=dataset.registry.latest(topic.name).schema_text,
        partition_by="subreddit",
        database=dataset.database,
        trigger=DrainTrigger.ONCE,
        operation=operation,
    )


def _stored(dataset: Dataset, source: Channel) -> KeyedTable:
    return dataset.lake.table(
        source.topic.name, FORUM_TABLE_SPEC, dataset.database
    ).overwrite(source.read())
