"""Replay recorded topics in arrival order to simulate live traffic for a job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from tarnflow.lake import Lake
from tarnflow.operators.joins import microseconds
from tarnflow.operators.ordered import max_before, with_running
from tarnflow.operators.transforms import union_all
from tarnflow.sources.channels import Channel
from tarnflow.sources.topics import FileTopic, to_storage_format
from tarnflow.storage import generate_unique_name
from tarnflow.tables.folders import rebalance_by_partition, write_parquet

# Each step is read separately, so its read parallelism is limited by its number of row groups.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(2 * 2**20)}


class Replay:
    """Replays recorded channels into copies that advance together by one ``interval`` of arrival time per step.

    A message's arrival time is the running maximum timestamp of its partition. This preserves both
    the offset order within each partition and the lateness of late messages.
    """

    def __init__(
        self, lake: Lake, recorded_channels: Sequence[Channel], interval: timedelta
    ):
        self._recorded = recorded_channels
        self._interval = interval
        folder = lake.root / "replays" / generate_unique_name()
        self._pending = folder / "pending"
        self._live = folder / "live"
        self.channels = []
        for index, channel in enumerate(recorded_channels):
            (self._live / "start" / f"copy={index}").make_folder()
            replay_topic = FileTopic(
                f"{channel.topic.name}-replay", self._live / "*" / f"copy={index}"
            )
            self.channels.append(replace(channel, topic=replay_topic))

    def __iter__(self) -> Iterator[int]:
        """Publish each non-empty interval to all replay channels at once and yield its index since the Unix epoch."""
        topic_dfs = (
            channel.topic.read().withColumn("copy", F.lit(i))
            for i, channel in enumerate(self._recorded)
        )
        running_max_df = with_running(
            union_all(topic_dfs),
            ["copy", "partition"],
            ["offset"],
            seen=max_before(F.col("timestamp")),
        )
        arrival_micros = F.unix_micros(F.greatest("timestamp", "seen")).cast(
            "decimal(20)"
        )
        storage_df = to_storage_format(
            running_max_df.withColumn(
                "step", F.floor(arrival_micros / microseconds(self._interval))
            ),
            "step",
            "copy",
        )
        write_parquet(
            rebalance_by_partition(storage_df, ["step", "copy"]),
            self._pending,
            ["step", "copy"],
            **_SMALL_ROW_GROUPS,
        )
        for step in sorted(
            int(folder.name.removeprefix("step="))
            for folder in self._pending.matches("step=*")
        ):
            (self._pending / f"step={step}").move_to(self._live / f"step={step}")
            yield step
