"""Test helpers for populating topics, simulating crashes and running jobs in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.jobs.joins import JoinInputs
from tarnflow.lake import Lake
from tarnflow.operators.formats import value_format
from tarnflow.sources.channels import Channel
from tarnflow.sources.topics import MESSAGE_SCHEMA, FileTopic
from tests.avro_by_hand import write_framed_record, build_record_schema


def at(hour: float) -> datetime:
    return datetime(2024, 3, 9) + timedelta(hours=hour)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def send(
    topic: FileTopic,
    messages: Iterable[tuple[datetime, bytes | None]],
    key: bytes | None = None,
) -> None:
    """Append one file of ``(timestamp, value)`` messages to partition 0, simulating an external producer."""
    topic_dir = Path(topic.location.path)
    file_index = len(list(topic_dir.glob("*.parquet")))
    rows = [
        (1000 * file_index + i, 0, timestamp, key, value)
        for i, (timestamp, value) in enumerate(messages)
    ]
    pq.write_table(
        _to_arrow_table(rows, StructType.fromDDL(MESSAGE_SCHEMA)),
        topic_dir / "_sending",
    )
    (topic_dir / "_sending").rename(topic_dir / f"{file_index}.parquet")


class UserTopics:
    """Event and update topics that accept ``(user_id, hour, feature)`` rows."""

    def __init__(self, lake: Lake):
        self._schemas = {
            name: build_record_schema(
                event_timestamp="long", user_id="int", **{feature: "double"}
            )
            for name, feature in (("events", "feature2"), ("updates", "feature1"))
        }
        channels = (
            Channel(lake.topic(name), value_format(schema, "avro", 1))
            for name, schema in self._schemas.items()
        )
        self.inputs = JoinInputs(*channels)

    def send(self, events: Iterable[tuple] = (), updates: Iterable[tuple] = ()) -> None:
        for channel, rows in zip(self.inputs.channels, (events, updates)):
            send(
                channel.topic,
                [(at(row[1]), self._value(channel.topic.name, *row)) for row in rows],
            )

    def _value(
        self, topic_name: str, user_id: int, hour: float, feature: float
    ) -> bytes:
        record = {
            "event_timestamp": int(hour),
            "user_id": user_id,
            "feature1": feature,
            "feature2": feature,
        }
        return write_framed_record(self._schemas[topic_name], 1, record)


def delete_last_commits(lake_dir: Path | str) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake_dir).glob("checkpoints/*/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def run_in_parallel(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``func`` for each name and wait for completion. Planning dominates small jobs, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
