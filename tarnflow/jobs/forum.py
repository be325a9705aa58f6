"""Forum pipeline: publish polled records to topics and maintain the posts and comments tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.jobs.enrichment import enrich_from_table
from tarnflow.lake import Lake
from tarnflow.operators.codec import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    Route,
    route_json_topics,
)
from tarnflow.operators.joins import with_watermark
from tarnflow.operators.keyed import TableSpec, join_null_safe, latest_by_key
from tarnflow.operators.transforms import union_all
from tarnflow.sources.channels import Channel
from tarnflow.sources.forum import POST_PREFIX
from tarnflow.sources.topics import Topic
from tarnflow.storage import materialize
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import Trigger, write_keyed_stream
from tarnflow.tables.folders import BatchFolder
from tarnflow.tables.keyed import KeyedTable


def route_feed(
    feed: DataFrame, communities: Collection[str], topics: Mapping[str, Topic]
) -> None:
    """Publish polled records from the given communities as JSON, with one topic per record kind.

    A row of kind ``k`` holds its record in the column ``k_data``. Messages are keyed by record id
    and published in feed order, so that later polls of a record follow earlier ones.
    """
    for kind, topic in topics.items():
        messages = route_json_topics(
            feed, {kind: Route(f"{kind}_data", topic.name)}, communities
        )
        topic.publish(
            messages.selectExpr("key", "value", "polled_at AS timestamp", "feed_id"),
            order=["feed_id"],
        )


def quarantine_messages(
    lake: Lake, sources: Sequence[Channel], table: str, database: str | None = None
) -> KeyedTable:
    """Upsert the channels' rejected messages into one dead-letter table. Reruns create no duplicates."""
    rejected = union_all(source.reject(source.topic.read()) for source in sources)
    return lake.table(
        table,
        TableSpec(MESSAGE_ID_COLUMNS, "kafka_timestamp", partition_by="topic"),
        database,
    ).write(rejected)


def backfill_table(lake: Lake, source: Channel, table: KeyedTable) -> DataFrame:
    """Upsert a whole topic into an existing table as one batch, and return a change report.

    The report has each incoming record, its ``replaced_rows`` count, their latest timestamp as
    ``old_timestamp``, and a ``change_type`` of ``insert``, ``update`` or ``unchanged``. Change
    detection compares payload columns only.
    """
    existing = table.read()
    key_columns = table.spec.identity
    payload_columns = [
        name
        for name in existing.columns
        if name not in key_columns and not name.startswith("kafka_")
    ]
    BatchFolder(lake.rejects(table.name) / "catch_up").append(
        source.reject(source.topic.read())
    )
    records = source.only(*key_columns, *payload_columns).read()
    incoming = materialize(
        latest_by_key(records, key_columns, MESSAGE_ORDER_COLUMNS).select(
            *existing.columns
        )
    )

    matched = join_null_safe(
        existing,
        incoming.select(*key_columns, F.struct(*payload_columns).alias("_incoming")),
        key_columns,
        "inner",
    )
    replaced = matched.groupBy(*key_columns).agg(
        F.count("*").alias("replaced_rows"),
        F.max("kafka_timestamp").alias("old_timestamp"),
        F.when(F.every(F.struct(*payload_columns) == F.col("_incoming")), "unchanged")
        .otherwise("update")
        .alias("change_type"),
    )
    insert_defaults = {"replaced_rows": 0, "change_type": "insert"}
    report = materialize(
        join_null_safe(incoming, replaced, key_columns, "left").fillna(insert_defaults)
    )
    table.write(incoming)
    return report


def purge_removed_threads(posts: KeyedTable, comments: KeyedTable) -> DataFrame:
    """Delete removed and spam posts with all their comments, and return row counts per table and community.

    Comments are deleted first, so an interrupted run is safe to retry.
    """

    def count_rows(alias: str) -> DataFrame:
        rows = union_all(
            t.read().select(F.lit(t.name).alias("table_name"), "subreddit")
            for t in (posts, comments)
        )
        return rows.groupBy("table_name", "subreddit").agg(F.count("*").alias(alias))

    counts_before = materialize(count_rows("rows_before"))
    removed_posts = posts.read().filter("removed OR spam").select("subreddit", "id")
    removed_link_ids = removed_posts.select(_link_id())
    comments.write(
        comments.read()
        .join(removed_link_ids, "link_id", "left_semi")
        .select("subreddit", "id"),
        "delete",
    )
    posts.write(removed_posts, "delete")
    rows_after = F.zeroifnull("rows_after")
    return join_null_safe(
        counts_before, count_rows("rows_after"), ["table_name", "subreddit"], "left"
    ).select(
        *counts_before.columns,
        (F.col("rows_before") - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )


def count_hourly_comments(
    lake: Lake,
    comments: Channel,
    table: str,
    database: str | None = None,
    lateness: timedelta | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Maintain comment metrics per community and UTC hour, upserting the windows that change.

    The state has one small row per group, so by default there is no watermark and all late messages count.
    """
    job = Job(lake, table, trigger)
    messages = job.follow(
        comments.only("subreddit", "parent_id", "controversiality", "score")
    )
    if lateness:
        messages = with_watermark(messages, "kafka_timestamp", lateness)
    metrics = messages.groupBy(F.window("kafka_timestamp", "1 hour"), "subreddit").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("parent_id").startswith(POST_PREFIX)).alias("top_level"),
        F.count_if(F.col("controversiality") > 0).alias("controversial"),
        F.max("score").alias("max_score"),
    )
    hourly_metrics = metrics.selectExpr(
        "window.start AS window_start", "* EXCEPT (window)"
    )
    spec = TableSpec(["window_start", "subreddit"], "messages")
    target = lake.buffered_table(table, spec, database, keep_newest=False)
    return job.launch(
        write_keyed_stream(
            hourly_metrics, target, job.checkpoint, trigger, mode="update"
        ),
        target,
    )


def enrich_comments_with_posts(
    lake: Lake, comments: Channel, posts: DataFrame, name: str, trigger: Trigger = 30
) -> Job:
    """Append each comment message, enriched with its post if one matches in the same community."""
    post_lookup = posts.select(
        "subreddit", _link_id(), "id", "author", "link_flair_text", "created_utc"
    )

    def select_output(joined: DataFrame) -> DataFrame:
        return joined.selectExpr(
            *(f"left.{name}" for name in (*MESSAGE_ID_COLUMNS, "subreddit")),
            "left.id AS comment_id",
            "right.id AS post_id",
            "right.author AS post_author",
            "right.link_flair_text AS post_flair",
            "try_subtract(left.created_utc, right.created_utc) AS seconds_after_post",
        )

    source = comments.only("subreddit", "link_id", "created_utc")
    return enrich_from_table(
        lake,
        source,
        post_lookup,
        ["subreddit", "link_id"],
        select_output,
        name,
        trigger,
    )


def _link_id() -> Column:
    """Build a post's ``link_id``, the join key that its comments reference."""
    return F.concat(F.lit(POST_PREFIX), "id").alias("link_id")
