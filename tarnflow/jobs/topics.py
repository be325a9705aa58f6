"""Topic-to-topic jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.lake import Lake
from tarnflow.operators.codec import (
    MESSAGE_ID_COLUMNS,
    to_dead_letters,
    decode_with_writer_schema,
    decode_topic,
    encode_topic,
    with_envelope,
)
from tarnflow.operators.joins import with_watermark
from tarnflow.operators.ordered import max_before, with_running
from tarnflow.operators.transforms import (
    rekey,
    scale_values,
    observe_metrics,
    union_all,
)
from tarnflow.sources.channels import Channel
from tarnflow.sources.generated import generate_records
from tarnflow.sources.registry import SchemaRegistry
from tarnflow.sources.topics import FileTopic, Topic
from tarnflow.storage import cached, materialize
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import (
    MicroBatch,
    Trigger,
    write_batches,
    write_topic_stream,
)
from tarnflow.streaming.state import BatchStateTable
from tarnflow.tables.folders import BatchFolder


def transform_topic(
    lake: Lake,
    source: Channel,
    target: Channel,
    column: str = "feature1",
    factor: float = 1000,
    trigger: Trigger = 0,
) -> Job:
    """Copy a topic with one field scaled, preserving keys and timestamps. No shuffle is required.

    The observations ``before`` and ``after`` report metrics on either side of the scaling; see ``Job.observed``.
    """
    job = Job(lake, target.topic.name, trigger)
    metrics = [
        F.min(column).alias("least"),
        F.avg(column).alias("mean"),
        F.max(column).alias("greatest"),
    ]
    scaled = observe_metrics(
        scale_values(
            observe_metrics(job.subscribe(source), "before", *metrics), column, factor
        ),
        "after",
        *metrics,
    )
    messages = encode_topic(
        scaled, target.format, key="kafka_key", time="kafka_timestamp"
    )
    with_offsets = messages.withColumnsRenamed(
        dict(zip(MESSAGE_ID_COLUMNS, ("partition", "offset")))
    )
    return job.launch(
        write_topic_stream(with_offsets, target.topic, job.checkpoint, trigger), target
    )


def rekey_topic(source: Channel, target: Topic, column: str) -> DataFrame:
    """Republish decodable messages in order, keyed by a payload field and with their values unchanged.

    Returns them with their ``source_partition`` and ``source_offset``. For a file topic they also
    have their new ``partition`` and ``offset``, which lets a consumer translate its offsets.
    """
    decoded = decode_topic(source.topic.read(), source.format.only(column)).filter(
        "payload IS NOT NULL"
    )
    messages = rekey(decoded, f"payload.{column}").selectExpr(
        "key",
        "value",
        "timestamp",
        "partition AS source_partition",
        "offset AS source_offset",
    )
    order_columns = ("timestamp", "source_partition", "source_offset")
    if not isinstance(target, FileTopic):
        target.publish(messages, order_columns)
        return messages
    with_offsets = materialize(target.place(messages, order_columns))
    target.mirror(with_offsets)
    return with_offsets


def seed_topics(targets: Sequence[Channel], sizes: Sequence[int], seed: int) -> None:
    """Populate Avro topics with generated records. File topics assign contiguous offsets."""
    for target, size in zip(targets, sizes, strict=True):
        records = generate_records(
            target.topic.spark,
            target.format.schema,
            size,
            f"{seed}/{target.topic.name}",
        )
        messages = encode_topic(records, target.format, key="record_key")
        target.topic.publish(messages.withColumnRenamed("record_no", "sequence"))


def recover_old_versions(
    lake: Lake, topic: Topic, registry: SchemaRegistry, name: str
) -> DataFrame:
    """Decode each message with its writer schema. Undecodable messages go to the rejects under ``name``."""
    decoded = decode_with_writer_schema(topic.read(), registry.formats(topic.name))
    BatchFolder(lake.rejects(name)).append(to_dead_letters(decoded))
    return with_envelope(decoded.filter("reason IS NULL"), "version_no", "payload.*")


def split_late_messages(
    lake: Lake,
    topic: Topic,
    name: str,
    lateness: timedelta = timedelta(hours=1),
    trigger: Trigger = 30,
) -> Job:
    """Route messages to ``on_time`` or ``late`` by how far they lag their partition's high-water mark.

    A message's ``high_mark`` is the maximum timestamp at any lower offset in its partition. The marks
    are persisted across micro-batches, which must deliver each partition in offset order.
    """
    job = Job(lake, name, trigger)
    high_water_marks = BatchStateTable(job.state)
    output = BatchFolder(lake.output(name))
    lag_ms = F.greatest(
        F.expr("(unix_micros(high_mark) - unix_micros(kafka_timestamp)) div 1000"),
        F.lit(0),
    )
    lateness_columns = {
        "behind_ms": lag_ms,
        "is_late": lag_ms > lateness / timedelta(milliseconds=1),
    }

    def split_batch(batch: MicroBatch) -> None:
        timestamps = batch.rows.select("kafka_partition", "kafka_timestamp")
        # A saved high-water mark has a null offset, so it sorts before the batch's messages.
        messages = union_all(
            [batch.rows, high_water_marks.added_to(timestamps.limit(0), batch.number)]
        )
        with_high_mark = with_running(
            messages,
            ["kafka_partition"],
            ["kafka_offset"],
            high_mark=max_before(F.col("kafka_timestamp")),
        )
        with cached(
            with_high_mark.filter("kafka_offset IS NOT NULL").withColumns(
                lateness_columns
            )
        ) as classified:
            BatchFolder(output.location / "on_time").append(
                classified.filter("NOT is_late"), batch.write_id
            )
            BatchFolder(output.location / "late").append(
                classified.filter("is_late"), batch.write_id
            )
        by_partition = high_water_marks.added_to(timestamps, batch.number).groupBy(
            "kafka_partition"
        )
        high_water_marks.save(
            by_partition.agg(F.max("kafka_timestamp").alias("kafka_timestamp")),
            batch.number,
        )

    stream = with_envelope(job.messages(topic), "value AS raw_value")
    return job.launch(
        write_batches(stream, split_batch, job.checkpoint, trigger), output
    )


def deduplicate_messages(
    lake: Lake,
    source: Topic,
    target: Topic,
    remember: timedelta | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Forward messages deduplicated by key and value bytes, dropping tombstones.

    The state holds a SHA-256 digest per distinct message. Digests are retained indefinitely unless
    ``remember`` bounds the time within which a duplicate can arrive.
    """
    job = Job(lake, target.name, trigger)
    length_prefix = F.concat(
        F.coalesce(F.length("key"), F.lit(-1)).cast("string"), F.lit(":")
    ).cast("binary")
    digest = F.unhex(
        F.sha2(F.concat(length_prefix, F.coalesce("key", F.lit(b"")), "value"), 256)
    )
    messages = (
        job.messages(source)
        .filter("value IS NOT NULL")
        .drop("topic")
        .withColumn("digest", digest)
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch to reduce the shuffle.
    locally_deduplicated = messages.mapInArrow(deduplicate_batches, messages.schema)
    if remember:
        deduplicated = with_watermark(
            locally_deduplicated, "timestamp", remember
        ).dropDuplicatesWithinWatermark(["digest"])
    else:
        deduplicated = locally_deduplicated.dropDuplicates(["digest"])
    return job.launch(
        write_topic_stream(deduplicated, target, job.checkpoint, trigger), target
    )
