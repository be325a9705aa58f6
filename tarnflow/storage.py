"""Shared file system utilities, idempotent writes and materialization of intermediate results."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tarnflow.session import is_local

_COMPLETE = "_COMPLETE"


def generate_unique_name() -> str:
    """Return a random token that is valid in folder and database names."""
    return uuid.uuid4().hex[:16]


def resolve_write_name(write_id: str | None) -> str:
    """Return ``write_id`` after validating it as a non-hidden folder name, or generate one if it is ``None``."""
    if write_id is not None and not re.fullmatch(
        r"[A-Za-z0-9][A-Za-z0-9_.-]*", write_id
    ):
        raise ValueError(
            f"a write id is a letter or digit followed by letters, digits or '_.-', not {write_id!r}"
        )
    return write_id or generate_unique_name()


@dataclass(frozen=True)
class Location:
    """A file or folder path on any Hadoop-compatible file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._qualified.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._qualified.toString()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _qualified(self):
        return self._file_system.makeQualified(self._hadoop_path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def matches(self, pattern: str) -> list[Location]:
        """Return the entries in this folder that match the glob ``pattern``, in sorted order."""
        return [self._of(status) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> Location | None:
        """Return the last entry, in sorted order, that matches the glob ``pattern``, or ``None``."""
        statuses = self._glob(pattern)
        return self._of(statuses[len(statuses) - 1]) if statuses else None

    def _glob(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def _of(self, status) -> Location:
        return Location(self.spark, status.getPath().toString())

    def move_to(self, target: Location) -> None:
        """Rename a file or folder. The target must not exist yet."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"cannot move {self.path} to {target.path}; is another writer active?"
            )

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def touch(self) -> None:
        """Create an empty file, which must not exist yet."""
        self._file_system.create(self._hadoop_path, False).close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f"_draft-{generate_unique_name()}"
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read this folder as Parquet, using the types and column order of ``schema`` even for partition columns."""
        quoted_columns = ("`" + name.replace("`", "``") + "`" for name in schema.names)
        return self.spark.read.schema(schema).parquet(self.path).select(*quoted_columns)


@dataclass(frozen=True)
class OwnedFolder:
    """A file or folder created by this process. Only such paths may be deleted."""

    location: Location

    def discard(self) -> None:
        self.location._file_system.delete(self.location._hadoop_path, True)


def is_complete(folder: Location) -> bool:
    """Return whether ``write_once`` has committed this folder."""
    return (folder / _COMPLETE).exists()


def write_once(
    target: Location, write_fn: Callable[[Location], None]
) -> OwnedFolder | None:
    """Write ``target`` idempotently, returning ``None`` if an earlier attempt already wrote its files.

    ``write_fn`` writes to a hidden staging folder, which is marked as ready and then moved. The target
    is committed by a marker written last, so atomic renames are not required: a retry resumes an
    interrupted move with the same files. Where renames are atomic, readers also never see partial output.
    """
    if is_complete(target):
        return None
    staging_prefix = f"_draft-{hashlib.sha256(target.name.encode()).hexdigest()[:16]}"
    if ready_marker := target.parent.last_match(f"{staging_prefix}-*/ready"):
        _move_missing_files(ready_marker.parent / "files", target)
        (target / _COMPLETE).touch()
        return None
    staging = OwnedFolder(target.parent / f"{staging_prefix}-{generate_unique_name()}")
    write_fn(staging.location / "files")
    if target.exists():
        # This partial write has no staging folder to resume from. Keep its files, but hide them to avoid duplicates.
        target.move_to(target.parent / f"_unfinished-{generate_unique_name()}")
    (staging.location / "ready").touch()
    _move_missing_files(staging.location / "files", target)
    (target / _COMPLETE).touch()
    staging.discard()
    return OwnedFolder(target)


def _move_missing_files(source: Location, target: Location) -> None:
    """Recursively move the files missing from ``target``. Each file appears atomically, even on an object store."""
    if not target.exists():
        source.move_to(target)
    elif not target.is_file():
        for entry in source.matches("*"):
            _move_missing_files(entry, target / entry.name)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnflow-"))
        root = sc.getCheckpointDir()
    return OwnedFolder(Location(spark, root) / f"tarnflow-{generate_unique_name()}")


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict
    folder: OwnedFolder

    def replaced_by(self, df: DataFrame, **metrics: Column) -> Snapshot:
        """Snapshot ``df`` as the next state of an iteration, then delete this snapshot."""
        next_snapshot = snapshot(df, **metrics)
        self.folder.discard()
        return next_snapshot

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read this snapshot in another Spark session."""
        return Location(spark, self.folder.location.path).read_parquet(self.rows.schema)


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``df`` and truncate its lineage, so that executor loss only requires a re-read."""
    folder = create_scratch_folder(df.sparkSession)
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    df.write.parquet(folder.location.path)
    return Snapshot(
        folder.location.read_parquet(df.schema),
        observation.get if metrics else {},
        folder,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, for plans that use it several times."""
    return snapshot(df).rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
