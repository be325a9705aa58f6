"""Pipelines that ingest, materialize and enrich the user topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.numbers import finite_or_null
from tarnflow.jobs import enrichment, ingest, joins
from tarnflow.jobs.sessions import track_sessions
from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS, decode_topic
from tarnflow.operators.intervals import build_validity_intervals
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.channels import Channel
from tarnflow.streaming.sinks import DrainTrigger

USER_KEY = ["user_id"]


def get_user_topics(dataset: Dataset) -> joins.JoinInputs:
    return joins.JoinInputs(
        events=dataset.channel("table2"), updates=dataset.channel("table1")
    )


def ingest_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic ingest job on Avro events, with a composite key, no partitioning and no catalog entry."""
    dataset = Dataset(spark, data_dir)
    job = ingest.ingest_topic(
        dataset.lake,
        dataset.topic("table2"),
        table="events",
        keys="user_id,event_timestamp",
        order_by="kafka_timestamp",
        schema=dataset.registry.latest("table2").schema_text,
        fmt="avro",
        trigger=DrainTrigger.ONCE,
    )
    return job.wait().read()


def drain_topic_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all updates to plain Parquet in one run, and read them back."""
    dataset = Dataset(spark, data_dir)
    return (
        ingest.drain_topic(dataset.lake, dataset.channel("table1"), "updates")
        .wait()
        .read()
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the update stream and return the latest update for each user."""
    dataset = Dataset(spark, data_dir)
    job = ingest.materialize_changelog(
        dataset.lake,
        dataset.channel("table1"),
        "latest_updates",
        USER_KEY,
        trigger=DrainTrigger.ONCE,
    )
    return (
        job.wait()
        .read()
        .select(*USER_KEY, *MESSAGE_ORDER_COLUMNS, "event_timestamp", "feature1")
    )


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the updates to validity intervals for point-in-time lookups of a user's value."""
    updates = (
        Dataset(spark, data_dir)
        .channel("table1")
        .read()
        .select(*USER_KEY, *MESSAGE_ORDER_COLUMNS, "feature1")
    )
    return build_validity_intervals(
        updates, USER_KEY, MESSAGE_ORDER_COLUMNS, "feature1"
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    dataset = Dataset(spark, data_dir)
    sum_columns = {
        "events": F.lit(1),
        "feature2_sum": F.zeroifnull(finite_or_null(F.col("feature2"))),
    }
    return (
        track_sessions(
            dataset.lake,
            dataset.channel("table2"),
            "visits",
            USER_KEY,
            sum_columns,
            trigger=DrainTrigger.ONCE,
        )
        .wait()
        .read()
    )


def enrich_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event with its user's point-in-time value, and return the new topic's decoded records."""
    target = _build_enriched_channel(Dataset(spark, data_dir))
    decoded_df = decode_topic(target.topic.read(), target.format)
    return decoded_df.selectExpr(
        "timestamp AS kafka_timestamp", "hex(key) AS key_hex", "payload.*"
    )


def upsert_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded topic of enriched events into a table with one current row per user."""
    dataset = Dataset(spark, data_dir)
    return _upsert_and_read(dataset, dataset.channel("joined-tables"))


def enrich_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment and the per-user upsert as two jobs connected only by a topic."""
    dataset = Dataset(spark, data_dir)
    users = _upsert_and_read(dataset, _build_enriched_channel(dataset))
    return users.select(
        *USER_KEY, "kafka_timestamp", "event_timestamp", "feature1", "feature2"
    )


def _build_enriched_channel(dataset: Dataset) -> Channel:
    target = dataset.new_channel("joined-tables")
    enrichment.enrich_topic(
        dataset.lake, get_user_topics(dataset), target, trigger=DrainTrigger.FINAL
    ).wait()
    return target


def _upsert_and_read(dataset: Dataset, source: Channel) -> DataFrame:
    job = enrichment.upsert_enriched(
        dataset.lake,
        source,
        "enriched_users",
        dataset.database,
        trigger=DrainTrigger.ONCE,
    )
    return job.wait().read()
