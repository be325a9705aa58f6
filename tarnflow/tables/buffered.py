"""A merge-on-read keyed table for frequent upserts, whose cost scales with batch size rather than table size.

Each batch is precombined and appended to a small delta table (``recent``), leaving the base table
(``stored``) untouched. The table is exposed as a view that merges the two, without shuffling the base
as long as the delta can be broadcast. Periodic compaction applies the delta to the base in one upsert.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tarnflow.operators.keyed import (
    TableSpec,
    parse_column_names,
    latest_by_key,
    precombine,
)
from tarnflow.storage import Location, resolve_write_name
from tarnflow.tables.catalog import read_table, sql_name, sync_view
from tarnflow.tables.keyed import KeyedTable

COMPACT_EVERY = 100

_WRITE_SEQUENCE_COLUMN = "_turn"


class BufferedTable:
    """A table with one row per key, stored at ``location`` and registered in ``database`` under the folder's name.

    With ``keep_newest``, the row with the highest ordering value is kept; otherwise the row from the
    latest batch is. Every ``compact_every`` batches, compaction rewrites the affected partitions once.
    The base and delta tables are also registered, as ``<name>_stored`` and ``<name>_recent``.
    """

    def __init__(
        self,
        location: Location,
        spec: TableSpec,
        database: str | None = None,
        buckets: int = 0,
        keep_newest: bool = True,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = location.spark
        self.name = location.name
        self.spec = spec
        self.database = database
        self.keep_newest = keep_newest
        self.compact_every = compact_every
        self.stored = KeyedTable(
            location, spec, database, buckets, entry=f"{self.name}_stored"
        )
        delta_spec = replace(spec, partition_by=(), tie_break=())
        self.recent = KeyedTable(
            location / "recent", delta_spec, database, entry=f"{self.name}_recent"
        )
        # Held while files are replaced. Other queries in this process acquire it to read a consistent snapshot.
        self.lock = self.stored.lock

    def create(self, schema: StructType) -> BufferedTable:
        """Create the table so it is queryable before the first write, or add new columns to an existing table."""
        self.stored.create(schema)
        self.recent.create(
            StructType(
                [
                    *self.stored.files.schema,
                    StructField(_WRITE_SEQUENCE_COLUMN, IntegerType()),
                ]
            )
        )
        self._register()
        return self

    def upsert(
        self, batch_df: DataFrame, write_id: str | None = None, has_rows: bool = False
    ) -> BufferedTable:
        """Upsert a batch that has the table's columns. The write is idempotent for a given ``write_id``.

        Empty batches are skipped. Set ``has_rows`` if the batch is known to be non-empty to avoid an extra scan.
        """
        write_id = resolve_write_name(write_id)
        if self.stored.is_done(write_id):
            self._register()
        elif self.recent.is_done(write_id) or not has_rows and batch_df.isEmpty():
            return self
        elif self.stored.files.is_empty():
            self.stored.write(batch_df, "upsert", write_id)
            self._register()
        else:
            write_sequence = (
                self.recent.files.scan().agg(F.max(_WRITE_SEQUENCE_COLUMN)).first()[0]
                or 0
            ) + 1
            delta_df = (
                precombine(batch_df, self.spec)
                .drop(*self.spec.tie_break)
                .withColumn(_WRITE_SEQUENCE_COLUMN, F.lit(write_sequence))
            )
            if write_sequence == 1:
                self._register(expect_recent=True)
            self.recent.write(delta_df, "insert", write_id)
            if write_sequence >= self.compact_every:
                self.compact()
        return self

    def compact(self) -> BufferedTable:
        """Merge the delta rows into the base table. Retrying after an interruption is idempotent."""
        with self.lock:
            delta_df = self.recent.read()
            latest_df = latest_by_key(
                delta_df, self.spec.identity, self._precedence
            ).drop(_WRITE_SEQUENCE_COLUMN)
            self.stored.write(latest_df, "upsert", keep_newest=self.keep_newest)
            self._register()
            self.recent.overwrite(delta_df.limit(0))
        return self

    def read(self) -> DataFrame:
        """Read the current rows, through the catalog if the table is registered."""
        if not self.database:
            tables = {"stored": self.stored.read(), "recent": self.recent.read()}
            if self.recent.files.is_empty():
                return tables["stored"]
            return self.spark.sql(self._merged("{stored}", "{recent}"), **tables)
        name = sql_name(self.database, self.name)
        if not self.spark.catalog.tableExists(name):
            self.create(self.stored.read().schema)
        return read_table(self.spark, name)

    @property
    def _precedence(self) -> tuple[str, ...]:
        return (
            (*self.spec.order_by, _WRITE_SEQUENCE_COLUMN)
            if self.keep_newest
            else (_WRITE_SEQUENCE_COLUMN,)
        )

    def _register(self, expect_recent: bool = False) -> None:
        """Sync the catalog view. It reads only the base table unless delta rows exist or are expected."""
        if self.database:
            statement = self.stored.files.statement()
            if expect_recent or not self.recent.files.is_empty():
                statement = self._merged(
                    f"({statement})", f"({self.recent.files.statement()})"
                )
            sync_view(self.spark, self.database, self.name, statement)

    def _merged(self, base_sql: str, delta_sql: str) -> str:
        """Build SQL that unions base rows with the latest delta rows, dropping any superseded by the other side."""

        def format_columns(
            names: Iterable[str], template: str = "{}", separator: str = ", "
        ) -> str:
            return separator.join(
                template.format(sql_name(name))
                for name in parse_column_names(list(names))
            )

        columns = format_columns(self.stored.files.schema.names)
        key_columns = format_columns(self.spec.identity)
        keys_match = format_columns(self.spec.identity, "old.{0} <=> new.{0}", " AND ")
        old_ordering, new_ordering = (
            f"struct({format_columns(self.spec.order_by, alias + '.{}')})"
            for alias in ("old", "new")
        )
        supersedes_base = (
            f"{new_ordering} >= {old_ordering}" if self.keep_newest else "true"
        )
        row_number = f"row_number() OVER (PARTITION BY {key_columns} ORDER BY {format_columns(self._precedence, '{} DESC')})"
        stale_anti_join = ""
        if self.keep_newest:
            # Semi-join against the delta first, so that the large base table is never shuffled.
            newer_base_sql = f"SELECT * FROM {base_sql} old LEFT SEMI JOIN {delta_sql} new ON {keys_match} AND NOT {supersedes_base}"
            stale_anti_join = f"LEFT ANTI JOIN ({newer_base_sql}) old ON {keys_match} AND NOT {supersedes_base}"
        return (
            f"SELECT {columns} FROM {base_sql} old LEFT ANTI JOIN {delta_sql} new ON {keys_match} AND {supersedes_base} "
            f"UNION ALL SELECT {columns} "
            f"FROM (SELECT * FROM (SELECT *, {row_number} AS _place FROM {delta_sql}) WHERE _place = 1) new {stale_anti_join}"
        )
