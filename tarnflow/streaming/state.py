"""State persisted across micro-batches, in folders next to the checkpoint.

Per-key state functions send all rows for a key to one Python task. Storing state as a DataFrame
lets each micro-batch use the batch operators instead, which split hot keys. State is versioned
by batch ID, so a replayed batch starts from the same state as its original attempt.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.transforms import union_all
from tarnflow.storage import Location, OwnedFolder, is_complete, write_once

_BATCH_COLUMN = "_batch"


class BatchStateTable:
    """A bounded state table that each micro-batch replaces with a new snapshot."""

    def __init__(self, location: Location):
        self._location = location
        self._written: dict[int, OwnedFolder | None] = {}

    def added_to(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with the state saved by the batch before ``batch_id``."""
        return (
            self._snapshot(batch_id - 1).read_parquet(df.schema).unionByName(df)
            if batch_id
            else df
        )

    def save(self, df: DataFrame, batch_id: int) -> None:
        self._written[batch_id] = write_once(
            self._snapshot(batch_id), lambda staging: df.write.parquet(staging.path)
        )
        if expired_snapshot := self._written.pop(batch_id - 2, None):
            expired_snapshot.discard()

    def _snapshot(self, batch_id: int) -> Location:
        return self._location / f"{batch_id:010d}"


class BatchProgress:
    """Small JSON state that each micro-batch computes once from the previous batch's state."""

    def __init__(self, location: Location, **initial: object):
        self._location, self._initial = location, initial
        self._written: dict[int, OwnedFolder] = {}

    def advance(
        self, batch_id: int, update_fn: Callable[[dict], dict]
    ) -> tuple[dict, dict]:
        """Return the state before and after ``batch_id``, computing and saving the new state if it is missing."""
        previous_state = self._read(batch_id - 1) if batch_id else self._initial
        if not self._file(batch_id).exists():
            self._file(batch_id).write_text(json.dumps(update_fn(previous_state)))
            self._written[batch_id] = OwnedFolder(self._file(batch_id))
        if expired_file := self._written.pop(batch_id - 2, None):
            expired_file.discard()
        return previous_state, self._read(batch_id)

    def _read(self, batch_id: int) -> dict:
        return json.loads(self._file(batch_id).read_text())

    def _file(self, batch_id: int) -> Location:
        return self._location / f"{batch_id:010d}.json"


class BatchLog:
    """An append-only log whose rows never expire. Each micro-batch writes only its own rows, regardless of log size.

    Each group of ``merge_every`` batches is compacted once into a single folder, so that reads open few files.
    """

    def __init__(self, location: Location, schema: StructType, merge_every: int = 100):
        self._location = location
        self._schema = schema
        self._merge_every = merge_every
        self._written: dict[int, OwnedFolder] = {}

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows and compact when due. Must be called for every batch, even an empty one."""
        if batch_folder := self._write(
            df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long")),
            batch_id,
            batch_id + 1,
        ):
            self._written[batch_id] = batch_folder
        batch_range = range(batch_id - self._merge_every, batch_id)
        if (
            batch_id
            and batch_id % self._merge_every == 0
            and not is_complete(self._folder(batch_range.start, batch_range.stop))
        ):
            uncompacted_df = self._scan([self._folder(i, i + 1) for i in batch_range])
            self._write(
                uncompacted_df.hint("rebalance"), batch_range.start, batch_range.stop
            )
            for batch_folder in filter(
                None, [self._written.pop(i, None) for i in batch_range]
            ):
                batch_folder.discard()

    def through(self, batch_id: int, since: int = 0) -> DataFrame:
        """Return the rows appended by batches ``since`` through ``batch_id``, inclusive."""
        group_size = self._merge_every
        first_uncompacted = batch_id - batch_id % group_size
        folders = [
            self._folder(start, start + group_size)
            for start in range(
                since - since % group_size, first_uncompacted, group_size
            )
        ]
        folders += [
            self._folder(i, i + 1)
            for i in range(max(since, first_uncompacted), batch_id + 1)
        ]
        return (
            self._scan(folders)
            .filter(F.col(_BATCH_COLUMN) >= since)
            .drop(_BATCH_COLUMN)
        )

    def _scan(self, folders: list[Location]) -> DataFrame:
        reader = self._location.spark.read.schema(
            StructType(list(self._schema)).add(_BATCH_COLUMN, "long")
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _write(self, df: DataFrame, start: int, end: int) -> OwnedFolder | None:
        return write_once(
            self._folder(start, end), lambda staging: df.write.parquet(staging.path)
        )

    def _folder(self, start: int, end: int) -> Location:
        return self._location / f"{start:010d}-{end:010d}"


class MultiplexedStreams:
    """Unions several streams into one, so that they share micro-batches and a single checkpoint."""

    def __init__(self, *inputs: DataFrame):
        self._columns = [df.columns for df in inputs]
        self.stream = union_all(
            df.withColumn("_input", F.lit(index)) for index, df in enumerate(inputs)
        )

    def split(self, batch_df: DataFrame) -> list[DataFrame]:
        """Split a micro-batch into one DataFrame per input stream."""
        return [
            batch_df.filter(F.col("_input") == index).select(*columns)
            for index, columns in enumerate(self._columns)
        ]
