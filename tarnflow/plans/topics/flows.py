"""Pipelines that transform, rekey, seed, deduplicate and audit topics."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.analytics import audits
from tarnflow.functions.frames import frame_schema_id
from tarnflow.jobs import topics
from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS, decode_topic, with_envelope
from tarnflow.operators.transforms import union_all
from tarnflow.plans.dataset import TOPIC_TABLES, Dataset
from tarnflow.streaming.sinks import DrainTrigger

log = logging.getLogger(__name__)

AVRO_TOPICS = ("table1", "table2", "joined-tables", "power-consumption")
LATENESS_THRESHOLDS = tuple(
    timedelta(minutes=minutes) for minutes in (1, 10, 60, 360, 1440)
)
PROBE_RECORDS = 1000
SEED = 42


def transform_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the updates to a new topic with ``feature1`` multiplied by 1000, and return its records."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_channel("trans-table1")
    job = topics.transform_topic(
        dataset.lake, dataset.channel("table1"), target, trigger=DrainTrigger.ONCE
    ).wait()
    for metrics in job.observed():
        log.info("%s: %s", job.name, metrics)
    published_df = with_envelope(
        decode_topic(target.topic.read(), target.format),
        "payload.*",
        "hex(value) AS value_hex",
    )
    return published_df.drop("kafka_partition", "kafka_offset")


def rekey_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the events keyed by user, and return each message's old and new partition and offset."""
    dataset = Dataset(spark, data_dir)
    source = dataset.channel("table2")
    num_partitions = source.topic.read().select("partition").distinct().count()
    return topics.rekey_topic(
        source, dataset.lake.topic("table2-by-user", max(num_partitions, 1)), "user_id"
    ).selectExpr(
        "source_partition",
        "source_offset",
        "timestamp AS kafka_timestamp",
        "hex(key) AS key_hex",
        "hex(value) AS value_hex",
        "partition AS new_partition",
        "offset AS new_offset",
    )


def seed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed three staging topics with deterministic records, sizing the user topics to match the live ones."""
    dataset = Dataset(spark, data_dir)
    record_counts = {
        name: dataset.topic(name).read().count() for name in ("table1", "table2")
    } | {"test-topic": PROBE_RECORDS}
    targets = [dataset.new_channel(name) for name in record_counts]
    topics.seed_topics(targets, list(record_counts.values()), SEED)
    return union_all(target.topic.read() for target in targets).select(
        "topic",
        F.col("offset").alias("record_no"),
        frame_schema_id(F.col("value")).alias("schema_id"),
        F.col("key").cast("string").alias("key_text"),
        F.hex("value").alias("value_hex"),
    )


def split_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the events into on-time and late (over an hour behind their partition), and return both outputs."""
    dataset = Dataset(spark, data_dir)
    job = topics.split_late_messages(
        dataset.lake,
        dataset.topic("table2"),
        "events_by_lateness",
        trigger=DrainTrigger.ONCE,
    )
    return job.wait().read().drop("kafka_key", "raw_value")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent meter messages into a new topic, and return its messages."""
    dataset = Dataset(spark, data_dir)
    source = dataset.topic("power-consumption")
    target = dataset.lake.topic("power-consumption-unique")
    deduplicated_df = (
        topics.deduplicate_messages(
            dataset.lake, source, target, trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )
    return with_envelope(deduplicated_df, "hex(value) AS value_hex").select(
        "kafka_key", "value_hex", *MESSAGE_ORDER_COLUMNS
    )


def audit_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the message frames of the four Avro topics against the schema registry."""
    dataset = Dataset(spark, data_dir)
    messages = union_all(dataset.topic(name).read() for name in AVRO_TOPICS)
    return audits.audit_frames(messages, dataset.table("schema_versions"))


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, offset gaps and out-of-order messages of each partition of the recorded topics."""
    dataset = Dataset(spark, data_dir)
    report = audits.audit_offsets(
        union_all(dataset.topic(name).read() for name in TOPIC_TABLES)
    )
    return report.replace(TOPIC_TABLES, subset=["topic"]).withColumnRenamed(
        "topic", "table_name"
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages per topic at lateness thresholds from one minute to one day."""
    dataset = Dataset(spark, data_dir)
    return audits.profile_lateness(
        union_all(dataset.topic(name).read() for name in TOPIC_TABLES),
        LATENESS_THRESHOLDS,
    )
