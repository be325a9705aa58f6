"""Data lake directory layout shared by all jobs in a deployment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarnflow.operators.keyed import TableSpec
from tarnflow.sources.topics import DEFAULT_PARTITIONS, FileTopic
from tarnflow.storage import Location
from tarnflow.tables.buffered import BufferedTable
from tarnflow.tables.folders import BatchFolder
from tarnflow.tables.keyed import KeyedTable


@dataclass(frozen=True)
class Lake:
    """A root directory on shared storage. A job restarted with the same name resumes from its checkpoint."""

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Lake:
        return cls(Location(spark, path))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def topic(self, name: str, partitions: int = DEFAULT_PARTITIONS) -> FileTopic:
        return FileTopic(name, self.root / "topics" / name, partitions).create()

    def table(
        self,
        name: str,
        spec: TableSpec,
        database: str | None = None,
        buckets: int = 0,
        keep_rejects: bool = False,
    ) -> KeyedTable:
        """Return a keyed table. With ``keep_rejects``, rows with no key are quarantined instead of failing a write."""
        rejects = BatchFolder(self.rejects(name) / "keyless") if keep_rejects else None
        return KeyedTable(self.root / "tables" / name, spec, database, buckets, rejects)

    def buffered_table(
        self, name: str, spec: TableSpec, database: str | None = None, **options
    ) -> BufferedTable:
        """Return a keyed table for streaming upserts. ``options`` are passed to ``BufferedTable``."""
        return BufferedTable(self.root / "tables" / name, spec, database, **options)

    def output(self, name: str) -> Location:
        return self.root / "outputs" / name

    def checkpoint(self, name: str) -> Location:
        return self.root / "checkpoints" / name

    def rejects(self, name: str) -> Location:
        return self.root / "rejects" / name
