"""Topics: partitioned logs of binary keys and values, backed by Kafka or Parquet.

Both backends are read as ``key, value, topic, partition, offset, timestamp`` from the earliest
offset, and both accept rows of ``key, value, timestamp``, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.sources.parquet import stream_parquet
from tarnflow.storage import Location, is_complete, resolve_write_name, write_once

DEFAULT_PARTITIONS = 6

# Schema of messages stored in Parquet.
MESSAGE_SCHEMA = "msg_offset long, msg_partition int, msg_timestamp timestamp, msg_key binary, msg_value binary"
_STORED_FIELDS = ("offset", "partition", "timestamp", "key", "value")
_SEGMENT_DIGITS = 10
_SEGMENT_NUMBER_GLOB = "[0-9]" * _SEGMENT_DIGITS


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory. Each write adds one numbered segment directory.

    ``files_per_batch`` limits the number of files read per micro-batch. Only one producer may write
    at a time; any number of jobs may read.
    """

    name: str
    location: Location
    partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def create(self) -> FileTopic:
        """Create the topic directory so it can be read before the first message is published."""
        self.location.make_folder()
        return self

    def unthrottled(self) -> FileTopic:
        return replace(self, files_per_batch=None)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._as_messages(reader.parquet(self.location.path))

    def stream(self) -> DataFrame:
        return self._as_messages(
            stream_parquet(
                self.location,
                MESSAGE_SCHEMA,
                recursiveFileLookup=True,
                maxFilesPerTrigger=self.files_per_batch,
            )
        )

    def publish(
        self,
        messages: DataFrame,
        order: Sequence[str] = (),
        write_id: str | None = None,
    ) -> None:
        """Append ``messages``. The write is idempotent for a given ``write_id``.

        Messages are hash-partitioned by key, or round-robin if the key is null. Offsets increase in
        ``order``, with gaps, unless the messages provide a zero-based ``sequence`` column.
        """
        if not self._has_write(write_id):
            self.mirror(self.place(messages, order), write_id)

    def mirror(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append messages with their existing ``partition`` and ``offset``, without a shuffle."""
        if not self._has_write(write_id):
            new_segment = self.location / _segment_name(
                self._segment_count(), resolve_write_name(write_id)
            )
            write_once(
                self._segment_of(write_id) or new_segment,
                lambda staging_dir: to_storage_format(messages).write.parquet(
                    staging_dir.path
                ),
            )

    def place(self, messages: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Assign partitions and offsets to ``messages``, continuing after the topic's highest offset.

        The sort is range-partitioned by ``order`` rather than by topic partition, so offset
        assignment is distributed across tasks even for a hot key.
        """
        sorted_df = messages.orderBy(*order) if order else messages
        sequence = (
            F.col("sequence")
            if "sequence" in messages.columns
            else F.monotonically_increasing_id()
        )
        with_offsets_df = sorted_df.withColumn("offset", sequence + self._next_offset())
        partition_key = F.when(F.col("key").isNull(), F.col("offset")).otherwise(
            F.xxhash64("key")
        )
        return with_offsets_df.withColumn(
            "partition", F.pmod(partition_key, F.lit(self.partitions)).cast("int")
        )

    def _as_messages(self, stored_df: DataFrame) -> DataFrame:
        messages = stored_df.toDF(*_STORED_FIELDS)
        return messages.select(
            "key",
            "value",
            F.lit(self.name).alias("topic"),
            "partition",
            "offset",
            "timestamp",
        )

    def _segment_count(self) -> int:
        last_segment = self.location.last_match(f"{_SEGMENT_NUMBER_GLOB}-*")
        return int(last_segment.name[:_SEGMENT_DIGITS]) + 1 if last_segment else 0

    def _next_offset(self) -> int:
        """Return the highest offset plus one. Only the latest non-empty segment is scanned."""
        if self.location.last_match("[^_.]*") is None:
            return 0
        segments_newest_first = (
            self.location.last_match(_segment_name(n, "*"))
            for n in reversed(range(self._segment_count()))
        )
        for location in chain(filter(None, segments_newest_first), [self.location]):
            max_offset = (
                replace(self, location=location).read().agg(F.max("offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _has_write(self, write_id: str | None) -> bool:
        segment = self._segment_of(write_id)
        return segment is not None and is_complete(segment)

    def _segment_of(self, write_id: str | None) -> Location | None:
        return (
            self.location.last_match(
                f"{_SEGMENT_NUMBER_GLOB}-{resolve_write_name(write_id)}"
            )
            if write_id
            else None
        )


def to_storage_format(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Project messages to the file topic storage schema, followed by ``extra_columns``."""
    return messages.selectExpr(
        *(f"`{name}` AS msg_{name}" for name in _STORED_FIELDS), *extra_columns
    )


def _segment_name(segment_no: int, write_id: str) -> str:
    return f"{segment_no:0{_SEGMENT_DIGITS}d}-{write_id}"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package; writes are at-least-once."""

    name: str
    spark: SparkSession
    servers: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> KafkaTopic:
        """No-op: Kafka topics are created by the cluster operator."""
        return self

    def unthrottled(self) -> KafkaTopic:
        return replace(self, messages_per_batch=None)

    @property
    def read_options(self) -> dict[str, str]:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**source_options, **rate_limit_options, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.read_options)
            .load()
            .drop("timestampType")
        )

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.format("kafka")
            .options(**self.read_options)
            .load()
            .drop("timestampType")
        )

    def publish(
        self,
        messages: DataFrame,
        order: Sequence[str] = (),
        write_id: str | None = None,
    ) -> None:
        """Send ``messages``. Kafka assigns timestamps, and preserves per-key order only if one task sends the key."""
        if order:
            messages = messages.repartition(
                F.coalesce("key", "value")
            ).sortWithinPartitions(*order)
        self._send(messages.select("key", "value"))

    def mirror(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Send messages in the order each task reads them; Kafka assigns partitions and offsets."""
        self._send(messages.select("key", "value"))

    def _send(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self.write_options).save()


Topic = FileTopic | KafkaTopic


def open_topic(spark: SparkSession, source: str, topic: str) -> Topic:
    """Open the named topic at ``source``, either a ``kafka://host:port`` URL or a directory."""
    if source.startswith("kafka://"):
        return KafkaTopic(topic, spark, source.removeprefix("kafka://"))
    return FileTopic(topic, Location(spark, source) / topic)


def read_topic(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Stream a topic's raw messages from its earliest offset."""
    return open_topic(spark, source, topic).stream()


def write_topic(
    messages: DataFrame, target: str, topic: str, order: Sequence[str] = ()
) -> None:
    """Publish a batch of ``key, value, timestamp`` rows."""
    open_topic(messages.sparkSession, target, topic).publish(messages, order)
