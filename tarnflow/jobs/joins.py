"""Watermarked stream-stream joins between an event topic and an update topic that share a join key."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.dates import max_timestamp
from tarnflow.lake import Lake
from tarnflow.operators.bundles import BundledJoin
from tarnflow.operators.joins import (
    EVENT_TIME_COLUMN,
    ONE_HOUR,
    STREAM_SALT_BUCKETS,
    RangeJoin,
    is_doubtful,
    flatten_join,
)
from tarnflow.operators.skew import HotKeys, is_too_small_to_cut
from tarnflow.operators.transforms import union_all
from tarnflow.session import tuned
from tarnflow.sources.channels import Channel
from tarnflow.sources.topics import FileTopic
from tarnflow.storage import Location, OwnedFolder
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import DrainTrigger, Trigger, run_one_batch, write_folders
from tarnflow.tables.folders import BatchFolder, write_parquet

# When enabled, Spark drops late rows using the previous micro-batch's watermark and evicts state using the current one.
_ALLOW_MULTIPLE_STATEFUL_SETTING = "spark.sql.streaming.statefulOperator.allowMultiple"


@dataclass(frozen=True)
class JoinInputs:
    """Two input channels and the payload field used as their join key.

    In joined rows, shared columns are prefixed with ``event_name`` and ``update_name``.
    """

    events: Channel
    updates: Channel
    key: str = "user_id"
    event_name: str = "table2"
    update_name: str = "table1"

    @property
    def channels(self) -> tuple[Channel, Channel]:
        return self.events, self.updates

    def shapes(self) -> list[DataFrame]:
        """Return event and update streams to derive schemas from. Kafka keys are not used in the join."""
        return [
            channel.accept(channel.topic.stream()).drop("kafka_key")
            for channel in self.channels
        ]

    def hot_keys(self, keys: Sequence[str]) -> tuple[HotKeys, HotKeys]:
        """Determine how to salt events and updates from the topics' current contents. Only samples are decoded."""
        backlogs = [channel.topic.read() for channel in self.channels]
        return HotKeys.find_for_pairs(
            backlogs, keys, [channel.only(*keys).accept for channel in self.channels]
        )

    def project(self, joined: DataFrame) -> DataFrame:
        return flatten_join(joined, self.event_name, self.update_name)


def join_topics(
    lake: Lake,
    inputs: JoinInputs,
    join: RangeJoin,
    name: str,
    lateness: timedelta = ONE_HOUR,
    trigger: Trigger = 30,
    spread: int = STREAM_SALT_BUCKETS,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
    bundle: timedelta | None = None,
) -> Job:
    """Append each row of a watermarked stream-stream join exactly once, with events on the left.

    Messages delayed by more than ``lateness`` may be dropped, and an unmatched row is emitted once
    the watermark passes it. ``DrainTrigger.FINAL`` flushes all such rows and permanently closes the
    join. If that is the first run of a join with both bounds, matched updates are never stored in state.

    Keys are salted based on their row and pair counts in the topics on the first run. If the topics
    are too small to profile, every key gets ``spread`` salt buckets, which replicates the updates in
    state. If given, ``summarise`` is applied to each micro-batch and only its result is written.

    With ``bundle``, a key's rows within a time bucket of that length share one state entry, which is
    much cheaper. The matched pairs are the same, but any event may also appear with nulls, even
    repeatedly. This suits aggregations that count matches; see ``BundledJoin``.
    """
    join.require_streamable()
    job = Job(lake, name, trigger)
    if job.was_closed() and trigger is not DrainTrigger.FINAL:
        raise ValueError(
            f"the join {name} was closed by a final run and would drop every new message"
        )
    join = _resolve_hot_keys(join, inputs, job, spread)
    bundled_join = BundledJoin(join, bundle) if bundle else None

    def join_channels(channels: Sequence[Channel]) -> DataFrame:
        streams = [job.follow(channel).drop("kafka_key") for channel in channels]
        if bundled_join:
            packed = map(bundled_join.pack, streams, ("left", "right"))
            return bundled_join.match(
                *(_apply_watermark(job, side, join, lateness) for side in packed)
            )
        return inputs.project(
            join.match_cells(
                *(_apply_watermark(job, side, join, lateness) for side in streams)
            )
        )

    joined = join_channels(inputs.channels)

    def finalize_output(df: DataFrame) -> DataFrame:
        pairs = inputs.project(bundled_join.unpack(df)) if bundled_join else df
        return summarise(pairs) if summarise else pairs

    output = BatchFolder(lake.output(name), finalize_output(joined.drop("copy")).schema)

    def write_output(df: DataFrame, folder: Location) -> None:
        if bundled_join or not join.needs_settling:
            write_parquet(finalize_output(df), folder)
            return
        staging = _stage_join_output(df, folder / "cells")
        resolved_partition = staging.location / "is_doubtful=false"
        if resolved_partition.exists() and not summarise:
            resolved_partition.move_to(folder / "certain")
        remaining = staging.location.read_parquet(df.schema)
        if not summarise:
            # Only unresolved rows remain. The explicit filter lets ``settle`` skip its scan for resolved ones.
            remaining = remaining.filter(is_doubtful())
        write_parquet(finalize_output(join.settle(remaining)), folder / "settled")
        staging.discard()

    if _should_advance_watermark_first(job, join):
        empty_topic = FileTopic("empty", job.state / "empty").create()
        run_one_batch(
            join_channels(
                [replace(channel, topic=empty_topic) for channel in inputs.channels]
            ),
            job.checkpoint,
        )
    return job.launch(
        write_folders(joined, write_output, output, job.checkpoint, trigger), output
    )


def _should_advance_watermark_first(job: Job, join: RangeJoin) -> bool:
    """Return whether to advance the watermark to its maximum in a separate micro-batch before the backlog.

    Backlog rows are then not treated as late, but are eligible for eviction on arrival. Spark joins
    the updates without storing them in state, except for those a full join must emit as unmatched.
    This requires a new checkpoint, with no topic offsets recorded yet, and updates that expire.
    """
    return (
        job.trigger is DrainTrigger.FINAL
        and join.earlier is not None
        and not job.checkpoint.exists()
        and job.lake.spark.conf.get(_ALLOW_MULTIPLE_STATEFUL_SETTING) == "true"
    )


def _stage_join_output(joined: DataFrame, folder: Location) -> OwnedFolder:
    """Write all rows in one pass, partitioned to separate the few unresolved rows from the final matched pairs."""
    with tuned(joined.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        write_parquet(
            joined.withColumn("is_doubtful", is_doubtful()), folder, ["is_doubtful"]
        )
    return OwnedFolder(folder)


def _resolve_hot_keys(
    join: RangeJoin, inputs: JoinInputs, job: Job, spread: int
) -> RangeJoin:
    """Detect hot keys on the first run, unless given. They are persisted because they determine the state layout."""
    hot_keys_file = job.state / "hot_keys.json"
    if not hot_keys_file.exists():
        left, right = join.hot_left, join.hot_right
        if not (left or right):
            left, right = inputs.hot_keys(join.keys)
            backlogs = (channel.topic.read() for channel in inputs.channels)
            if job.trigger is not DrainTrigger.FINAL and any(
                is_too_small_to_cut(df) or df.isEmpty() for df in backlogs
            ):
                left = replace(left, spread=spread)
        hot_keys_file.write_text(json.dumps([asdict(left), asdict(right)]))
    left, right = (HotKeys(**side) for side in json.loads(hot_keys_file.read_text()))
    return replace(join, hot_left=left, hot_right=right)


def _apply_watermark(
    job: Job, records: DataFrame, join: RangeJoin, lateness: timedelta
) -> DataFrame:
    """Return ``records`` with a watermark that a final run advances to its maximum using a sentinel row."""
    # The sentinel row needs non-null keys, or the join's null filter would drop it before the watermark.
    key_fields = (
        field
        for field in records.schema
        if field.name in (*join.keys, "_left_piece", "_right_piece")
    )
    sentinel_values = {
        join.time: max_timestamp(),
        **{field.name: F.lit(0).cast(field.dataType) for field in key_fields},
    }
    # Match the records' nullability, because a first micro-batch of only sentinel rows sets the state schema.
    nullable_columns = [
        F.when(F.isnotnull("value"), value).alias(name)
        for name, value in sentinel_values.items()
    ]
    sentinel_rows = job.closings().select(*nullable_columns)
    return join.watermarked(union_all([records, sentinel_rows]), lateness).filter(
        F.col(EVENT_TIME_COLUMN) < max_timestamp()
    )
