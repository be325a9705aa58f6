"""Jobs that ingest topics and queued writes into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.lake import Lake
from tarnflow.operators.codec import (
    MESSAGE_ORDER_COLUMNS,
    REJECTION_COLUMN,
    decode_with_writer_schema,
    select_payload,
    with_rejection,
)
from tarnflow.operators.formats import value_format
from tarnflow.operators.keyed import OPERATIONS, TableSpec, latest_by_key
from tarnflow.sources.channels import Channel
from tarnflow.sources.registry import SchemaRegistry
from tarnflow.sources.topics import Topic
from tarnflow.storage import Location, generate_unique_name
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import (
    DrainTrigger,
    MicroBatch,
    Trigger,
    create_keyed_writer,
    write_batches,
    write_keyed_stream,
    write_parquet_stream,
)
from tarnflow.streaming.state import BatchLog, MultiplexedStreams, BatchProgress
from tarnflow.tables.buffered import COMPACT_EVERY, BufferedTable
from tarnflow.tables.catalog import sync_table
from tarnflow.tables.folders import (
    BatchFolder,
    ParquetFolder,
    rebalance_by_partition,
    write_parquet,
)
from tarnflow.tables.keyed import KeyedTable

log = logging.getLogger(__name__)

_MIN_SENTINEL = -(2**62)


def ingest_topic(
    lake: Lake,
    topic: Topic,
    table: str,
    keys: str | Sequence[str],
    order_by: str | Sequence[str],
    schema: str,
    fmt: str = "json",
    partition_by: str | Sequence[str] = (),
    database: str | None = None,
    trigger: Trigger = 120,
    operation: str = "upsert",
    keep_newest: bool = True,
    buckets: int = 0,
    compact_every: int = COMPACT_EVERY,
) -> Job:
    """Stream a JSON or Avro topic into a keyed table, registered in the catalog if ``database`` is given.

    The table holds the four ``kafka_`` columns and every payload field. Ties in ``order_by`` go to
    the later message. With ``keep_newest=False``, a later micro-batch overwrites the stored row even
    if its own row is older. Upserts rewrite existing files only during compaction, every
    ``compact_every`` micro-batches. Undecodable and keyless messages go to the job's rejects.
    """
    spec = TableSpec(keys, order_by, partition_by)
    source = Channel(topic, value_format(schema, fmt), spec.keys)
    spec = replace(spec, order_by=(*spec.order_by, *MESSAGE_ORDER_COLUMNS))
    if operation == "upsert":
        options = {
            "buckets": buckets,
            "keep_newest": keep_newest,
            "compact_every": compact_every,
        }
        return ingest_channel(
            lake, source, lake.buffered_table(table, spec, database, **options), trigger
        )
    return ingest_channel(
        lake, source, lake.table(table, spec, database, buckets), trigger, operation
    )


def ingest_channel(
    lake: Lake,
    source: Channel,
    table: KeyedTable | BufferedTable,
    trigger: Trigger,
    operation: str = "upsert",
) -> Job:
    """Stream a preconfigured channel into a preconfigured table. See ``ingest_topic``."""
    job = Job(lake, table.name, trigger)
    messages = job.judged(source)
    writer = create_keyed_writer(
        table, messages.drop(REJECTION_COLUMN).schema, operation
    )
    return job.consume([messages], writer, table)


def drain_topic(lake: Lake, source: Channel, name: str) -> Job:
    """Append a topic's available messages to plain Parquet, then stop. Later runs append only new messages."""
    job = Job(lake, name, DrainTrigger.ONCE)
    records = job.subscribe(source)
    folder = ParquetFolder(lake.output(name), records.schema)
    return job.launch(
        write_parquet_stream(
            records, folder.location, job.checkpoint, DrainTrigger.ONCE
        ),
        folder,
    )


def land_payloads(
    lake: Lake, topic: Topic, registry: SchemaRegistry, name: str, trigger: Trigger = 30
) -> Job:
    """Append an Avro topic's payloads to plain Parquet, preserving nested types and omitting Kafka metadata.

    Each payload is decoded with the writer schema referenced in its wire-format header and stored
    with the latest schema, whose defaults fill missing fields. All other messages go to the job's rejects.
    """
    job = Job(lake, name, trigger)
    messages = with_rejection(
        decode_with_writer_schema(job.messages(topic), registry.formats(topic.name)),
        "payload",
    )
    table = BatchFolder(lake.output(name), select_payload(messages).schema)
    return job.consume(
        [messages],
        lambda batch, decoded: table.append(select_payload(decoded), batch.write_id),
        table,
    )


def materialize_changelog(
    lake: Lake,
    source: Channel,
    table: str,
    keys: Sequence[str],
    database: str | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Track the latest record per key in streaming state, and upsert the changed keys into a table."""
    job = Job(lake, table, trigger)
    latest_records = latest_by_key(
        job.follow(source).drop("kafka_key"), keys, MESSAGE_ORDER_COLUMNS
    )
    target = lake.buffered_table(
        table, TableSpec(keys, MESSAGE_ORDER_COLUMNS), database, keep_newest=False
    )
    return job.launch(
        write_keyed_stream(
            latest_records, target, job.checkpoint, trigger, mode="update"
        ),
        target,
    )


def apply_write_queue(
    lake: Lake, queue: DataFrame, table: KeyedTable, trigger: Trigger = 30
) -> Job:
    """Apply a stream of queued writes to a table, committing each before the next.

    Rows that share ``batch_no`` and ``write_op`` form one write, and writes are ordered by those two
    columns. The highest ``batch_no`` may still be incomplete, so it is buffered until a higher one
    arrives or ``DrainTrigger.FINAL`` closes the queue. Keyless rows, writes with an unsupported
    operation and late rows, at or below the last applied ``batch_no``, go to the lake's rejects
    under ``<table>_writes``.
    """
    job = Job(lake, f"{table.name}_writes", trigger)
    multiplexed = MultiplexedStreams(queue, job.closings().select())
    rejects = BatchFolder(lake.rejects(job.name))
    pending_log = BatchLog(job.state / "queue", queue.schema)
    # Track the last batch_no applied, the highest seen, and the first micro-batch with pending rows.
    progress = BatchProgress(
        job.state / "progress", applied=_MIN_SENTINEL, highest=_MIN_SENTINEL, since=0
    )
    batch_no_col = F.col("batch_no")
    operation_col = F.col("write_op")

    def process_batch(batch: MicroBatch) -> None:
        incoming, close_markers = multiplexed.split(batch.rows)

        def compute_progress(previous: dict) -> dict:
            (max_batch_no,) = incoming.agg(
                F.greatest(F.max(batch_no_col), F.lit(previous["highest"]))
            ).first()
            if not close_markers.isEmpty():
                return {
                    "applied": max_batch_no,
                    "highest": max_batch_no,
                    "since": batch.number + 1,
                }
            advanced = {
                "applied": max_batch_no - 1,
                "highest": max_batch_no,
                "since": batch.number,
            }
            return advanced if max_batch_no > previous["highest"] else previous

        previous, current = progress.advance(batch.number, compute_progress)
        reason = (
            F.when(~operation_col.isin(*OPERATIONS), "unsupported_operation")
            .when(batch_no_col <= previous["applied"], "already_applied")
            .when((operation_col != "delete_partition") & ~table.spec.has_key, "no_key")
        )
        rejected = incoming.withColumn("reason", reason).filter("reason IS NOT NULL")
        rejects.append(rejected, batch.write_id)
        _log_rejected_writes(rejected, table.name)
        pending_log.add(incoming.filter(reason.isNull()), batch.number)

        ready = pending_log.through(batch.number, previous["since"]).filter(
            batch_no_col.between(previous["applied"] + 1, current["applied"])
        )
        for batch_no, operation in (
            ready.select(batch_no_col, operation_col)
            .distinct()
            .orderBy(batch_no_col, operation_col)
            .toLocalIterator()
        ):
            rows = ready.filter(
                (batch_no_col == batch_no) & (operation_col == operation)
            ).drop("batch_no", "write_op")
            table.write(rows, operation, f"{batch.write_id}-{batch_no}-{operation}")

    return job.launch(
        write_batches(multiplexed.stream, process_batch, job.checkpoint, trigger), table
    )


def _log_rejected_writes(rejected: DataFrame, table: str) -> None:
    writes = (
        rejected.filter("reason != 'no_key'")
        .select("batch_no", "write_op", "reason")
        .distinct()
    )
    for batch_no, operation, reason in writes.toLocalIterator():
        if reason == "unsupported_operation":
            log.error(
                "batch %s for %s has the unsupported operation %r",
                batch_no,
                table,
                operation,
            )
        else:
            log.error(
                "rows of batch %s (%s) for %s arrived after its turn",
                batch_no,
                operation,
                table,
            )


def publish_table(
    lake: Lake,
    df: DataFrame,
    database: str,
    table: str,
    partition_by: Sequence[str] = (),
) -> Location:
    """Write ``df`` unchanged to a new folder, then point the catalog table at it. Earlier folders are retained."""
    folder = lake.output(f"{database}.{table}") / generate_unique_name()
    write_parquet(rebalance_by_partition(df, partition_by), folder, partition_by)
    sync_table(folder, database, table, df.schema, partition_by)
    return folder
