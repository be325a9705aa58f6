"""Plain Parquet outputs."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnflow.session import estimate_size_bytes, tuned
from tarnflow.storage import Location, resolve_write_name, write_once

COMPRESSION = "zstd"

_MIN_TASK_BYTES = 2 * 2**20
_MAX_TASK_BYTES = 256 * 2**20
_TARGET_TASK_COUNT = 8


def get_task_size_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE settings for ``rebalance_by_partition``: several tasks for small writes, large files for big ones."""
    # Coalescing tasks that write different table partitions reduces parallelism without reducing the file count.
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    if not df.isStreaming:
        advisory_bytes = min(
            max(estimate_size_bytes(df) // _TARGET_TASK_COUNT, _MIN_TASK_BYTES),
            _MAX_TASK_BYTES,
        )
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            advisory_bytes
        )
    return settings


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, so that a small partition is written by one task and a large one by many."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(
    df: DataFrame,
    location: Location,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: str,
) -> None:
    """Write zstd-compressed Parquet without repartitioning; see ``rebalance_by_partition``."""
    if mode == "append":
        # Appends with the same attempt ID share a staging folder and would commit files left by a killed job.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
    with tuned(df.sparkSession, get_task_size_settings(df) if partition_by else {}):
        writer = df.write.mode(mode).options(compression=COMPRESSION, **options)
        writer.partitionBy(*partition_by).parquet(location.path)


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet folder, optionally partitioned, that is read with an explicit schema."""

    location: Location
    schema: StructType

    def read(self) -> DataFrame:
        return self.location.read_parquet(self.schema)


@dataclass
class BatchFolder:
    """An append-only output with one subfolder per write, which makes replayed writes idempotent.

    Provide ``schema`` to allow reads before the first write.
    """

    location: Location
    schema: StructType | None = None

    def append(self, df: DataFrame, write_id: str | None = None) -> bool:
        """Append ``df`` and return whether it was evaluated. A replayed write skips evaluation."""
        self.schema = df.schema
        return (
            write_once(
                self.location / resolve_write_name(write_id),
                lambda staging: write_parquet(df, staging),
            )
            is not None
        )

    def read(self) -> DataFrame:
        reader = self.location.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(self.schema) if self.schema else reader).parquet(
            self.location.make_folder().path
        )
