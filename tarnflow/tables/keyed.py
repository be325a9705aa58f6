"""A persisted keyed table that applies the operations in ``tarnflow.operators.keyed`` exactly once.

Inserts, and the first write to an empty table, only append files. Any other write reads just the
partitions affected by its batch, stages their new content, and then overwrites them from the
staged data. If that is interrupted, the next write completes it first, so no stored row is lost.

A table supports one writer at a time, and writes are not atomic across partitions.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.keyed import (
    OPERATIONS,
    TableSpec,
    delete,
    insert,
    latest_by_key,
    precombine,
    validate_operation,
    get_matching_stored_rows,
)
from tarnflow.storage import (
    Location,
    cached,
    is_complete,
    generate_unique_name,
    resolve_write_name,
    write_once,
)
from tarnflow.tables.folders import BatchFolder
from tarnflow.tables.partitioned import WRITE_ID_COLUMN, PartitionedTable

Combine = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_LEVEL_OPERATIONS = ("insert_overwrite", "delete_partition")


class KeyedTable:
    """A keyed table stored at ``location``, registered in ``database`` as ``entry`` (default: the directory name).

    ``buckets`` splits each partition by a hash of the key, so that a small batch rewrites only part
    of a large partition. Rows without a key are written to ``rejects``, or fail the write if it is not set.
    """

    def __init__(
        self,
        location: Location,
        spec: TableSpec,
        database: str | None = None,
        buckets: int = 0,
        rejects: BatchFolder | None = None,
        entry: str | None = None,
    ):
        self.name = location.name
        self.spec = spec
        self.rejects = rejects
        self.files = PartitionedTable(
            location, spec.partition_by, database, spec.keys, buckets, entry
        )
        self._log = location / "writes"
        self._stages = location / "stages"
        # Held while files are replaced. Other queries in this process acquire it to read a consistent snapshot.
        self.lock = threading.RLock()

    def exists(self) -> bool:
        return self.files.schema is not None

    def create(self, schema: StructType) -> KeyedTable:
        """Create the table so it is queryable before its first write. If it exists, add any new columns."""
        self._finish_stages()
        self._declare(schema)
        self.files.sync()
        return self

    def read(self) -> DataFrame:
        """Read the current rows, through the catalog if the table is registered."""
        if not self.exists():
            raise LookupError(f"the table {self.name} has not been written yet")
        return self.files.read()

    def read_latest(self) -> DataFrame:
        """Read the latest row per ``spec.identity``, ignoring older versions left by inserts."""
        return self._latest(self.read())

    def write(
        self,
        batch_df: DataFrame,
        operation: str = "upsert",
        write_id: str | None = None,
        keep_newest: bool = False,
    ) -> KeyedTable:
        """Apply one of the six write operations. Idempotent for a given ``write_id``."""
        validate_operation(operation)
        write_id = resolve_write_name(write_id)
        writes_rows = operation not in ("delete", "delete_partition")
        if self.is_done(write_id) or not (writes_rows or self.exists()):
            return self
        if writes_rows:
            self._declare(batch_df.schema)
        if operation != "delete_partition":
            batch_df = self._keyed_rows(batch_df, write_id)
        batch_df = self._completed(batch_df, write_id)

        is_append_only = (
            operation in ("insert", "bulk_insert")
            or writes_rows
            and self.files.is_empty()
        )
        if is_append_only and self._is_first_attempt(write_id):
            append_df = (
                precombine(batch_df, self.spec) if operation == "upsert" else batch_df
            )
            self._append(
                append_df,
                write_id,
                cluster_by=self.spec.clustering if operation == "bulk_insert" else (),
            )
        elif operation in _PARTITION_LEVEL_OPERATIONS and self.spec.partition_by:
            self._replace_partitions(batch_df, write_id, refill=writes_rows)
        else:
            options = {"keep_newest": keep_newest} if operation == "upsert" else {}
            combine = partial(OPERATIONS[operation], spec=self.spec, **options)
            levels = (
                () if operation in _PARTITION_LEVEL_OPERATIONS else self.files.levels
            )
            self._rewrite(
                batch_df,
                combine,
                write_id,
                levels,
                may_empty=operation in ("delete", *_PARTITION_LEVEL_OPERATIONS),
            )
        return self

    def merge(
        self,
        batch_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        write_id: str,
    ) -> KeyedTable:
        """Merge partial aggregates, such as sums, into the stored aggregates exactly once.

        ``batch_df`` must have at most one row per ``spec.identity``. ``aggregate`` reduces the union of
        stored and incoming rows back to one row per identity.
        """
        if self.is_done(resolve_write_name(write_id)):
            return self
        self._declare(batch_df.schema)
        if self.files.is_empty() and self._is_first_attempt(write_id):
            self._append(self._completed(batch_df, write_id), write_id)
            return self

        def combine(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            matched_df = get_matching_stored_rows(
                stored_df, incoming_df, self.spec
            ).drop(WRITE_ID_COLUMN)
            aggregated_df = self._completed(
                aggregate(matched_df.unionByName(incoming_df)), write_id
            )
            return insert(
                delete(stored_df, incoming_df, self.spec), aggregated_df, self.spec
            )

        self._rewrite(batch_df, combine, write_id, self.files.levels)
        return self

    def overwrite(self, df: DataFrame) -> KeyedTable:
        """Replace the whole table, including its schema, with ``df`` deduplicated by ``precombine``."""
        write_id = generate_unique_name()
        self._finish_stages()
        deduplicated_df = precombine(self._keyed_rows(df, write_id), self.spec).drop(
            *self.spec.tie_break
        )
        output_df = deduplicated_df.withColumn(WRITE_ID_COLUMN, F.lit(write_id))
        if self.files.is_empty():
            self._declare(deduplicated_df.schema, replace=True)
            self._append(output_df, write_id)
        else:
            self._commit(
                output_df,
                write_id,
                lambda staged_df: {"schema": deduplicated_df.schema.jsonValue()},
            )
        return self

    def compact(self) -> KeyedTable:
        """Deduplicate to the latest row per ``spec.identity``, rewriting only partitions with duplicates."""
        self._finish_stages()
        duplicates_df = (
            self.read()
            .groupBy(*self.spec.identity)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        self._rewrite(
            duplicates_df,
            lambda df, _: self._latest(df),
            generate_unique_name(),
            self.files.levels,
        )
        return self

    def is_done(self, write_id: str) -> bool:
        """Return whether the write is committed, after completing any write interrupted after staging."""
        self._finish_stages()
        return (self._log / f"{write_id}.done").exists()

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.spec.identity, self.spec.order_by)

    def _declare(self, schema: StructType, replace: bool = False) -> None:
        missing_columns = {*self.spec.identity, *self.spec.order_by} - set(schema.names)
        if missing_columns:
            raise ValueError(
                f"the rows for {self.name} lack the columns {sorted(missing_columns)}"
            )
        self.files.declare(
            StructType([f for f in schema if f.name not in self.spec.tie_break]),
            replace,
        )

    def _keyed_rows(self, batch_df: DataFrame, write_id: str) -> DataFrame:
        if self.rejects is None:
            error_msg = f"a row for {self.name} has no value in any of {', '.join(self.spec.keys)}"
            key = self.spec.keys[0]
            return batch_df.withColumn(
                key,
                F.when(self.spec.has_key, F.col(key)).otherwise(
                    F.raise_error(error_msg)
                ),
            )
        self.rejects.append(batch_df.filter(~self.spec.has_key), write_id)
        return batch_df.filter(self.spec.has_key)

    def _completed(self, batch_df: DataFrame, write_id: str) -> DataFrame:
        """Add the write ID to the batch and fill any missing table columns with nulls."""
        batch_columns = set(batch_df.columns)
        null_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self.files.schema
            if f.name not in batch_columns
        }
        return batch_df.withColumns({**null_columns, WRITE_ID_COLUMN: F.lit(write_id)})

    def _append(
        self, df: DataFrame, write_id: str, cluster_by: Sequence[str] = ()
    ) -> None:
        with self.lock:
            self.files.append(df, cluster_by)
            self._end(write_id)

    def _replace_partitions(
        self, batch_df: DataFrame, write_id: str, refill: bool
    ) -> None:
        """Overwrite or drop the batch's partitions. None of their stored rows are kept, so retries need no staging."""
        with self.lock:
            partitions_to_drop = set()
            if not refill or self.files.buckets:
                existing = self.files.partitions(
                    self.files.scan(batch_df, self.spec.partition_by)
                )
                partitions_to_drop = (
                    existing - self.files.partitions(batch_df) if refill else existing
                )
            if refill:
                self.files.overwrite(batch_df, keep_other_partitions=True)
            self.files.drop_partitions(partitions_to_drop)
            self._end(write_id)

    def _rewrite(
        self,
        batch_df: DataFrame,
        combine: Combine,
        write_id: str,
        levels: Sequence[str],
        may_empty: bool = False,
    ) -> None:
        with cached(batch_df):
            if batch_df.isEmpty():
                self._end(write_id)
                return
            # Exclude rows that already have this write ID: they were left by an interrupted append.
            stored_df = self.files.scan(batch_df, levels).filter(
                ~F.col(WRITE_ID_COLUMN).eqNullSafe(write_id)
            )

            def build_plan(staged_df: DataFrame) -> dict:
                if not (may_empty and self.files.levels):
                    return {}
                return {
                    "vacated": sorted(
                        self.files.partitions(stored_df)
                        - self.files.partitions(staged_df)
                    )
                }

            self._commit(combine(stored_df, batch_df), write_id, build_plan)

    def _commit(
        self, df: DataFrame, write_id: str, build_plan: Callable[[DataFrame], dict]
    ) -> None:
        def write_staging_files(output_dir: Location) -> None:
            df.write.parquet(output_dir.path)
            (output_dir / "_plan.json").write_text(
                json.dumps(build_plan(output_dir.read_parquet(df.schema)))
            )

        staging_dir = write_once(self._stages / write_id, write_staging_files)
        self._finish_stages()
        if staging_dir:
            staging_dir.discard()

    def _finish_stages(self) -> None:
        for staging_dir in self._stages.matches("[^_.]*"):
            if (self._log / f"{staging_dir.name}.done").exists() or not is_complete(
                staging_dir
            ):
                continue
            plan = json.loads((staging_dir / "_plan.json").read_text())
            with self.lock:
                if "schema" in plan:
                    self._declare(StructType.fromJson(plan["schema"]), replace=True)
                self.files.overwrite(
                    staging_dir.read_parquet(self.files.stored_schema),
                    "schema" not in plan,
                )
                self.files.drop_partitions(plan.get("vacated", ()))
                self._end(staging_dir.name)

    def _is_first_attempt(self, write_id: str) -> bool:
        """Mark an append as started. Return False on a retry, which must handle files left by earlier attempts."""
        marker = self._log / f"{write_id}.begun"
        if marker.exists():
            return False
        marker.touch()
        return True

    def _end(self, write_id: str) -> None:
        self.files.sync()
        (self._log / f"{write_id}.done").touch()
