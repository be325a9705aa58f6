"""Checkpointed streaming sinks. Each starts a query that resumes from its checkpoint."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tarnflow.operators.bundles import WATERMARK_PROPERTY
from tarnflow.operators.keyed import validate_operation
from tarnflow.session import is_local, tuned
from tarnflow.sources.topics import Topic
from tarnflow.storage import Location, cached, write_once
from tarnflow.tables.buffered import BufferedTable
from tarnflow.tables.folders import (
    COMPRESSION,
    BatchFolder,
    rebalance_by_partition,
    get_task_size_settings,
)
from tarnflow.tables.keyed import KeyedTable

# Keep state on disk rather than on the heap, with one store per task and no disk preallocation.
# Changelog checkpointing uploads only the changes.
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

# A query copies the session config at startup and must see either all of the settings above or none.
_QUERY_START_LOCK = threading.Lock()


class DrainTrigger(Enum):
    """Triggers that stop the query once the available input is processed."""

    ONCE = "once"
    """Process the available messages and stop. A later run continues with newer messages."""

    FINAL = "final"
    """Treat the input as complete: process the backlog as one micro-batch and flush all buffered records."""


Trigger = float | DrainTrigger
"""A processing-time interval in seconds for a long-running query, or a ``DrainTrigger``."""


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. A replayed batch has the same ``number`` and ``write_id``.

    ``has_records`` is set once a scan of the batch has found at least one valid record.
    """

    rows: DataFrame
    number: int
    write_id: str
    has_records: bool = False


def write_batches(
    df: DataFrame,
    batch_fn: Callable[[MicroBatch], object],
    checkpoint: Location,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch. It must tolerate a replay of the last batch.

    ``batch_fn`` may read the rows any number of times, or not at all. Stateful operators commit only
    when their output is fully consumed, so batches of stateful queries are cached eagerly.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, _write_id(checkpoint, batch_id))
        if not (checkpoint / "state").exists():
            batch_fn(batch)
            return
        with cached(batch_df):
            batch_df.count()
            with _enable_adaptive_execution(batch_df.sparkSession):
                batch_fn(batch)

    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(process_batch), checkpoint, trigger
    )


def write_folders(
    df: DataFrame,
    write_fn: Callable[[DataFrame, Location], None],
    output: BatchFolder,
    checkpoint: Location,
    trigger: Trigger,
) -> StreamingQuery:
    """Write each micro-batch to a subfolder of ``output``.

    Batches are not cached, so ``write_fn`` must read all rows exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _propagate_watermark(checkpoint, batch_id):
            if not write_once(
                output.location / _write_id(checkpoint, batch_id),
                lambda staging: write_fn(batch_df, staging),
            ):
                # A replay skips the write, but stateful operators commit only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()

    return _start_query(df.writeStream.foreachBatch(process_batch), checkpoint, trigger)


def _write_id(checkpoint: Location, number: int) -> str:
    return f"{json.loads((checkpoint / 'metadata').read_text())['id']}-{number:010d}"


@contextmanager
def _propagate_watermark(checkpoint: Location, number: int) -> Iterator[None]:
    """Expose a micro-batch's watermark to its tasks. Rows after the watermark are never dropped as late."""
    offset_metadata = json.loads(
        (checkpoint / "offsets" / str(number)).read_text().splitlines()[1]
    )
    sc = checkpoint.spark.sparkContext
    sc.setLocalProperty(
        WATERMARK_PROPERTY, str(offset_metadata["batchWatermarkMs"] * 1000)
    )
    try:
        yield
    finally:
        sc.setLocalProperty(WATERMARK_PROPERTY, None)


@contextmanager
def _enable_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful queries disable it, but downstream batch operations need it."""
    previous_value = stream_session.conf.get(_AQE_ENABLED_CONF)
    stream_session.conf.set(_AQE_ENABLED_CONF, "true")
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED_CONF, previous_value)


def write_console(
    df: DataFrame,
    checkpoint: Location,
    trigger: Trigger = 10,
    shown: int = 20,
    record: BatchFolder | None = None,
) -> StreamingQuery:
    """Print the first ``shown`` rows of each micro-batch, and append the full batch to ``record`` if given.

    Spark's built-in console sink would first collect the whole batch to the driver.
    """

    def show_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            if record:
                record.append(batch_df, batch.write_id)
            print(f"Batch {batch.number}")
            batch_df.show(shown)

    return write_batches(df, show_batch, checkpoint, trigger)


def write_parquet_stream(
    df: DataFrame,
    location: Location,
    checkpoint: Location,
    trigger: Trigger = 10,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet folder. The file sink's metadata log provides exactly-once semantics."""
    writer = (
        rebalance_by_partition(df, partition_by)
        .writeStream.format("parquet")
        .partitionBy(*partition_by)
    )
    with tuned(df.sparkSession, get_task_size_settings(df) if partition_by else {}):
        return _start_query(
            writer.options(path=location.path, compression=COMPRESSION),
            checkpoint,
            trigger,
        )


def write_keyed_stream(
    df: DataFrame,
    table: KeyedTable | BufferedTable,
    checkpoint: Location,
    trigger: Trigger = 120,
    operation: str = "upsert",
    mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to a keyed table, with exactly-once semantics for every operation."""
    write_fn = create_keyed_writer(table, df.schema, operation)
    return write_batches(
        df, lambda batch: write_fn(batch, batch.rows), checkpoint, trigger, mode
    )


def create_keyed_writer(
    table: KeyedTable | BufferedTable, schema: StructType, operation: str
) -> Callable[[MicroBatch, DataFrame], object]:
    """Prepare ``table`` for ``schema`` and return a function that applies a micro-batch's records to it."""
    validate_operation(operation)
    if isinstance(table, BufferedTable):
        if operation != "upsert":
            raise ValueError(f"the buffered table {table.name} takes upserts only")
        table.create(schema)
        return lambda batch, df: table.upsert(df, batch.write_id, batch.has_records)
    if not operation.startswith("delete"):
        table.create(schema)
    return lambda batch, df: table.write(df, operation, batch.write_id)


def write_topic_stream(
    df: DataFrame, topic: Topic, checkpoint: Location, trigger: Trigger = 0
) -> StreamingQuery:
    """Forward messages that each derive from one source message, preserving source partitions and offsets."""
    messages_df = df.select("key", "value", "partition", "offset", "timestamp")
    return write_batches(
        messages_df,
        lambda batch: topic.mirror(batch.rows, batch.write_id),
        checkpoint,
        trigger,
    )


def await_any(spark: SparkSession, timeout: float | None = None) -> bool | None:
    """Block until any query in the session terminates, raising its error if it failed."""
    return spark.streams.awaitAnyTermination(timeout)


def run_one_batch(df: DataFrame, checkpoint: Location) -> None:
    """Commit exactly one micro-batch and discard its rows.

    A ``DrainTrigger`` would run an extra batch if the watermark advanced.
    """
    _start_query_with_trigger_options(
        df.writeStream.format("noop"), checkpoint, once=True
    ).awaitTermination()


def _start_query(
    writer: DataStreamWriter, checkpoint: Location, trigger: Trigger
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if isinstance(trigger, DrainTrigger)
        else {"processingTime": f"{trigger} seconds"}
    )
    return _start_query_with_trigger_options(writer, checkpoint, **trigger_options)


def _start_query_with_trigger_options(
    writer: DataStreamWriter, checkpoint: Location, **trigger_options: bool | str
) -> StreamingQuery:
    with _QUERY_START_LOCK, tuned(
        checkpoint.spark, _get_state_store_defaults(checkpoint.spark)
    ):
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = (
        {} if spark.conf.get(_STATE_STORE_CONF, None) else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if is_local(spark):
        # The state partition count is fixed on first run. In local mode, more partitions than cores only add commits.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
