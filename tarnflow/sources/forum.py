"""Schemas and readers for the forum posts and comments published by the poller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS
from tarnflow.operators.formats import JsonFormat
from tarnflow.operators.keyed import TableSpec, latest_by_key
from tarnflow.sources.channels import Channel
from tarnflow.sources.topics import Topic

# The forum prefixes an ID with its record type when another record references it.
POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"
DELETED = "[deleted]"

# DDL schemas for posts and comments.
POST_FIELDS = """
    archived boolean, author string, can_gild boolean, contest_mode boolean, created_utc long,
    domain string, gilded long, hidden boolean, hide_score boolean, id string, is_self boolean,
    link_flair_css_class string, link_flair_text string, locked boolean, name string,
    num_comments long, over_18 boolean, permalink string, post_hint string,
    preview map<string, array<map<string, map<string, string>>>>, quarantine boolean,
    removed boolean, saved boolean, score long, selftext string, spam boolean, spoiler boolean,
    stickied boolean, subreddit string, subreddit_id string, thumbnail string, title string,
    url string, visited boolean
"""
COMMENT_FIELDS = """
    archived boolean, author string, author_flair_text string, body string, can_gild boolean,
    controversiality long, created_utc long, gilded long, id string, link_id string,
    link_title string, link_url string, name string, parent_id string, replies map<string, string>,
    saved boolean, score long, score_hidden boolean, stickied boolean, subreddit string,
    subreddit_id string, subreddit_type string
"""

FORUM_TABLE_SPEC = TableSpec(
    keys="id", order_by=MESSAGE_ORDER_COLUMNS, partition_by="subreddit"
)


def create_posts_channel(topic: Topic) -> Channel:
    return Channel(topic, JsonFormat(StructType.fromDDL(POST_FIELDS)), keys=("id",))


def create_comments_channel(topic: Topic) -> Channel:
    return Channel(topic, JsonFormat(StructType.fromDDL(COMMENT_FIELDS)), keys=("id",))


def get_latest_versions(
    channel: Channel, *fields: str, identity: Sequence[str] = FORUM_TABLE_SPEC.identity
) -> DataFrame:
    """Return the latest polled version of each post or comment, decoding only ``identity`` and ``fields``."""
    versions = channel.only(*identity, *fields).read().drop("kafka_key")
    return latest_by_key(versions, identity, MESSAGE_ORDER_COLUMNS).select(
        *identity, *fields
    )


def author_or_null() -> Column:
    """Return the author, or null for a deleted account."""
    return F.nullif("author", F.lit(DELETED)).alias("author")


def strip_id_prefix(column: str, prefix: str) -> Column:
    """Strip ``prefix`` from the ID in ``column``, or return null if it references another record type."""
    return F.when(
        F.col(column).startswith(prefix),
        F.substr(F.col(column), F.lit(len(prefix) + 1)),
    )
