"""Sessionization of event streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.dates import utc_day
from tarnflow.lake import Lake
from tarnflow.operators.intervals import (
    aggregate_activity_slots,
    merge_spans,
    sessionize,
)
from tarnflow.operators.keyed import TableSpec
from tarnflow.sources.channels import Channel
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import MicroBatch, Trigger, write_batches
from tarnflow.tables.keyed import KeyedTable


@dataclass(frozen=True)
class Sessions:
    """A view of sessions, including open ones, derived from a table of activity slots."""

    slots: KeyedTable
    keys: Sequence[str]
    gap: timedelta
    sums: Sequence[str]

    def read(self) -> DataFrame:
        return sessionize(self.slots.read(), self.keys, self.gap, self.sums)


def track_sessions(
    lake: Lake,
    source: Channel,
    table: str,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    gap: timedelta = timedelta(minutes=30),
    trigger: Trigger = 30,
) -> Job:
    """Group each key's events into sessions separated by more than ``gap`` of inactivity.

    The state is a table of per-slot aggregates, partitioned by day and committed in sync with the
    checkpoint. A micro-batch rewrites only the affected days, late events always count and can merge
    two sessions, and hot keys are aggregated in parallel. Spark's session window would have to
    drop late events or re-emit every session in each batch.
    """
    job = Job(lake, table, trigger)
    slots = lake.table(
        table, TableSpec([*keys, "slot"], "session_end", partition_by="slot_day")
    )

    def aggregate_events(events: DataFrame) -> DataFrame:
        day = utc_day((F.col("slot") * gap.total_seconds()).cast("long"))
        return aggregate_activity_slots(
            events, keys, "kafka_timestamp", gap, sums
        ).withColumn("slot_day", day)

    def merge_batch(batch: MicroBatch) -> None:
        slots.merge(
            aggregate_events(batch.rows),
            lambda df: merge_spans(df, slots.spec.identity, sums),
            batch.write_id,
        )

    events = job.follow(source)
    slots.create(aggregate_events(events).schema)
    return job.launch(
        write_batches(events, merge_batch, job.checkpoint, trigger),
        Sessions(slots, keys, gap, list(sums)),
    )
