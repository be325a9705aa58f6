"""Write operations for keyed tables, as pure functions of the stored rows and an incoming batch.

A row's identity is its partition values plus its key values, compared with null-safe equality.
The same key in two partitions therefore identifies two different rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.keys import any_not_null, partition_path, record_key


@dataclass(frozen=True)
class TableSpec:
    """The columns that identify a row and determine its latest version.

    ``order_by`` columns are compared left to right, with nulls lowest. ``tie_break`` columns appear
    in incoming batches only to break ties and are not stored. Each list may be a comma-separated string.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    partition_by: Sequence[str] = ()
    tie_break: Sequence[str] = ()

    def __post_init__(self):
        for field in fields(self):
            object.__setattr__(
                self, field.name, parse_column_names(getattr(self, field.name))
            )
        if not self.keys or not self.order_by:
            raise ValueError(
                "a keyed table needs at least one key field and one ordering field"
            )

    @property
    def identity(self) -> tuple[str, ...]:
        return parse_column_names([*self.partition_by, *self.keys])

    @property
    def clustering(self) -> tuple[str, ...]:
        """The sort columns for a bulk insert. They extend beyond the key so that a hot key can span tasks."""
        return parse_column_names([*self.identity, *self.order_by, *self.tie_break])

    @property
    def has_key(self) -> Column:
        """Whether any key field is non-null. Rows with an all-null key cannot be stored."""
        return any_not_null([F.col(key) for key in self.keys])


def parse_column_names(names: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse a sequence or comma-separated string into distinct column names."""
    raw_names = names.split(",") if isinstance(names, str) else names or ()
    return tuple(dict.fromkeys(name.strip() for name in raw_names if name.strip()))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, dropping the right side's key columns."""
    aliases = {name: f"_other_{name}" for name in join_keys}
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row by ``order`` for each key, plus any ``aggregates`` over the key's rows.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task. On a
    stream in update mode, this emits the keys present in each micro-batch.
    """
    row = F.struct(
        *(
            name
            for name in parse_column_names([*order, *df.columns])
            if name not in keys
        )
    )
    # Comparing whole rows shuffles the ordering columns only once and breaks ties deterministically,
    # but maps are not orderable.
    has_map = any("map<" in dtype for _, dtype in df.dtypes)
    latest_row = F.max_by(row, F.struct(*order)) if has_map else F.max(row)
    aggregated = df.groupBy(*keys).agg(
        latest_row.alias("_last"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_last.{name}" for name in df.columns), *aggregates
    )


def range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``columns`` into evenly sized partitions and sort within each."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def with_record_key(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``record_key``, ``partition_path`` and ``key_valid``, which is false if the record key is null."""
    keyed = df.withColumns(
        {
            "record_key": record_key(keys),
            "partition_path": partition_path(partition_cols),
        }
    )
    return keyed.withColumn("key_valid", F.col("record_key").isNotNull())


def precombine(batch: DataFrame, spec: TableSpec, **aggregates: Column) -> DataFrame:
    """Deduplicate the batch by identity, keeping the row with the greatest ordering value."""
    return latest_by_key(
        batch, spec.identity, [*spec.order_by, *spec.tie_break], **aggregates
    )


def get_matching_stored_rows(
    stored: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the stored rows whose identity is in the batch."""
    return join_null_safe(
        stored, _select_distinct(batch, spec.identity), spec.identity, "left_semi"
    )


def upsert(
    stored: DataFrame, batch: DataFrame, spec: TableSpec, keep_newest: bool = False
) -> DataFrame:
    """Upsert the precombined batch, replacing all stored rows with a matching identity.

    By default, an incoming row is applied even if it is older. With ``keep_newest``, it is ignored when a
    matching stored row has a greater ordering value, which makes the result independent of batch boundaries.
    """
    incoming = precombine(batch, spec)
    if keep_newest:
        # Compare stored and incoming rows in one aggregation, reading only the stored identity and ordering columns.
        stored_versions = stored.select(
            *parse_column_names([*spec.identity, *spec.order_by]),
            F.lit(False).alias("_is_incoming"),
        )
        candidates = batch.withColumn("_is_incoming", F.lit(True)).unionByName(
            stored_versions, allowMissingColumns=True
        )
        latest = latest_by_key(
            candidates, spec.identity, [*spec.order_by, "_is_incoming", *spec.tie_break]
        )
        incoming = latest.filter("_is_incoming")
    return insert(
        join_null_safe(
            stored, incoming.select(*spec.identity), spec.identity, "left_anti"
        ),
        incoming,
        spec,
    )


def insert(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the batch without checking for existing keys, so duplicates are kept."""
    return stored.unionByName(batch.select(*stored.columns))


def bulk_insert(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the batch like ``insert``, after clustering it by partition and key."""
    return insert(stored, range_partition_and_sort(batch, spec.clustering), spec)


def insert_overwrite(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Overwrite the partitions present in the batch with its rows, without deduplicating them."""
    return insert(delete_partition(stored, batch, spec), batch, spec)


def delete(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Delete every row whose identity is in the batch. Unknown identities are ignored."""
    return join_null_safe(
        stored, _select_distinct(batch, spec.identity), spec.identity, "left_anti"
    )


def delete_partition(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Delete the partitions present in the batch. An unpartitioned table is treated as a single partition."""
    if not spec.partition_by:
        return stored.filter(~batch.exists())
    return join_null_safe(
        stored,
        _select_distinct(batch, spec.partition_by),
        spec.partition_by,
        "left_anti",
    )


OPERATIONS: dict[str, Callable[[DataFrame, DataFrame, TableSpec], DataFrame]] = {
    "upsert": upsert,
    "insert": insert,
    "bulk_insert": bulk_insert,
    "insert_overwrite": insert_overwrite,
    "delete": delete,
    "delete_partition": delete_partition,
}


def validate_operation(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is a supported write operation (case-sensitive)."""
    if name not in OPERATIONS:
        raise ValueError(
            f"unsupported write operation {name!r}; use one of {', '.join(OPERATIONS)}"
        )


def _select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()
