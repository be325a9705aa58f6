"""Jobs that enrich each event with a single value looked up by its join key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.jobs.ingest import ingest_channel
from tarnflow.jobs.joins import JoinInputs
from tarnflow.lake import Lake
from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS, encode_topic
from tarnflow.operators.joins import join_stream_asof, join_stream_static, microseconds
from tarnflow.operators.keyed import TableSpec
from tarnflow.sources.channels import Channel
from tarnflow.storage import cached
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import MicroBatch, Trigger, write_parquet_stream
from tarnflow.streaming.state import BatchLog, BatchProgress
from tarnflow.tables.folders import ParquetFolder

log = logging.getLogger(__name__)

GRACE_PERIOD = timedelta(days=2)

_WATERMARK_SAMPLE_SIZE = 9
_SENT_COLUMN = "_sent"
_MIN_SENTINEL = -(2**62)


def enrich_topic(
    lake: Lake,
    inputs: JoinInputs,
    target: Channel,
    grace: timedelta | None = GRACE_PERIOD,
    trigger: Trigger = 30,
) -> Job:
    """As-of join events to updates and publish each event once, preserving its key and timestamp.

    Target fields come from the event if it has them, otherwise from the update. Updates emit no output,
    never expire and never revise published records, so events may arrive arbitrarily late.

    Events are buffered until the watermark passes their timestamp, or until ``DrainTrigger.FINAL``.
    The watermark is the median timestamp of recent updates minus ``grace``, so a single outlier cannot
    advance it. Results are independent of batch boundaries unless an update arrives behind the watermark,
    which is logged. With ``grace=None``, events are published immediately and miss updates that arrive later.
    """
    job = Job(lake, target.topic.name, trigger)
    join_keys = [inputs.key]
    event_template_df, update_template_df = inputs.shapes()
    update_log = BatchLog(job.state / "updates", update_template_df.schema)
    # Store the timestamp as a number so that Parquet statistics can be used to skip events that are not due.
    event_time_us = F.unix_micros("kafka_timestamp")
    event_buffer = BatchLog(
        job.state / "events",
        event_template_df.withColumn(_SENT_COLUMN, event_time_us).schema,
    )
    # Events older than the watermark ``mark``, or from micro-batches before ``since``, are already published.
    progress = BatchProgress(
        job.state / "progress", witnesses=[], mark=_MIN_SENTINEL, since=0
    )

    def process_batch(
        batch: MicroBatch,
        events_df: DataFrame,
        updates_df: DataFrame,
        flush_df: DataFrame,
    ) -> None:
        def update_state(state: dict) -> dict:
            if grace is None or not flush_df.isEmpty():
                return state | {"since": batch.number + 1}
            return state | _advance_watermark(state, updates_df, grace)

        state, new_state = progress.advance(batch.number, update_state)
        is_due = (
            F.lit(True)
            if new_state["since"] > batch.number
            else F.col(_SENT_COLUMN) < new_state["mark"]
        )
        events_df = events_df.drop("kafka_key").withColumn(_SENT_COLUMN, event_time_us)
        update_log.add(updates_df.drop("kafka_key"), batch.number)
        event_buffer.add(events_df.filter(~is_due), batch.number)

        pending_df = event_buffer.through(batch.number, state["since"]).filter(
            F.col(_SENT_COLUMN) >= state["mark"]
        )
        due_df = events_df.unionByName(pending_df).filter(is_due).drop(_SENT_COLUMN)
        history_df = update_log.through(batch.number)
        if batch.number:
            history_df = history_df.join(
                due_df.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        update_columns = [
            f"right.{name}" for name in history_df.columns if name not in due_df.columns
        ]
        with cached(
            join_stream_asof(
                due_df, history_df, join_keys, MESSAGE_ORDER_COLUMNS
            ).select("left.*", *update_columns)
        ) as enriched_df:
            messages_df = encode_topic(
                enriched_df, target.format, key=inputs.key, time="kafka_timestamp"
            )
            target.topic.publish(messages_df, MESSAGE_ORDER_COLUMNS, batch.write_id)

    return job.consume(
        [*map(job.judged, inputs.channels), job.closings().select()],
        process_batch,
        target,
    )


def _advance_watermark(state: dict, updates_df: DataFrame, grace: timedelta) -> dict:
    """Return the updated timestamp samples and watermark, logging any late updates.

    Each new update adds its batch's median timestamp to a sliding window of samples. The watermark
    advances only when a majority of the window is more than ``grace`` ahead of it.
    """
    update_time_us = F.unix_micros("kafka_timestamp")
    aggs = [
        F.count(update_time_us),
        F.percentile_approx(update_time_us, 0.5),
        F.count_if(update_time_us < state["mark"]),
    ]
    count, median, late_count = updates_df.agg(*aggs).first()
    if late_count:
        log.warning(
            "%d updates are later than the grace of %s; events may have missed them",
            late_count,
            grace,
        )
    samples = [*state["witnesses"], *[median] * min(count, _WATERMARK_SAMPLE_SIZE)][
        -_WATERMARK_SAMPLE_SIZE:
    ]
    candidates = sorted(samples, reverse=True)[_WATERMARK_SAMPLE_SIZE // 2 :]
    return {
        "witnesses": samples,
        "mark": max([state["mark"], *(ts - microseconds(grace) for ts in candidates)]),
    }


def upsert_enriched(
    lake: Lake,
    source: Channel,
    table: str,
    database: str,
    key: str = "user_id",
    trigger: Trigger = 30,
) -> Job:
    """Upsert the latest message for each key into a registered, unpartitioned table, replacing the entire row."""
    return ingest_channel(
        lake,
        source,
        lake.buffered_table(table, TableSpec(key, MESSAGE_ORDER_COLUMNS), database),
        trigger,
    )


def enrich_from_table(
    lake: Lake,
    source: Channel,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    select_output: Callable[[DataFrame], DataFrame],
    name: str,
    trigger: Trigger = 30,
) -> Job:
    """Join events to a static lookup table and append one output row per event.

    ``select_output`` selects the output columns from the event (``left``) and its matching row (``right``).
    """
    job = Job(lake, name, trigger)
    joined_df = select_output(
        join_stream_static(
            job.follow(source), lookup_df, join_keys, source.hot_keys(join_keys)
        )
    )
    output_folder = ParquetFolder(lake.output(name), joined_df.schema)
    return job.launch(
        write_parquet_stream(
            joined_df, output_folder.location, job.checkpoint, trigger
        ),
        output_folder,
    )
