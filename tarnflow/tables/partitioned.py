"""A Parquet table with a persisted schema and partition-level updates.

Rows are stored in ``data/`` and modified only through Spark's own append and overwrite commands.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tarnflow.functions.keys import (
    EMPTY_TEXT,
    decode_partition_value_sql,
    decode_partition_value,
    encode_partition_value,
)
from tarnflow.operators.keyed import range_partition_and_sort, parse_column_names
from tarnflow.storage import Location, generate_unique_name
from tarnflow.tables.catalog import (
    Partition,
    read_table,
    sql_name,
    to_partition_clause,
    sync_table,
)
from tarnflow.tables.folders import rebalance_by_partition, write_parquet

WRITE_ID_COLUMN = "_write_id"
FILE_PATH_COLUMN = "_file_path"
BUCKET_COLUMN = "key_bucket"

# Above this many partitions, listing the whole table is faster than looking up each directory.
_MOST_NAMED_FOLDERS = 1000


class PartitionedTable:
    """Manages a table's directory and optional catalog entry.

    ``buckets`` adds the partition column ``key_bucket``, a hash of ``bucket_by``. Every row records
    the ID of the write that stored it, in a column that is not exposed in the catalog.
    """

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        database: str | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
        name: str | None = None,
    ):
        self.spark = location.spark
        self.name = name or location.name
        self.database = database
        self.data = location / "data"
        self._definitions = location / "definitions"
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by)
        self.buckets = buckets
        self.levels = [*partition_by, BUCKET_COLUMN] if buckets else list(partition_by)
        self._schema: StructType | None = None
        # Partitions written since the last ``sync``. None (unknown) before the first sync or after a failed write.
        self._written: set[Partition] | None = None

    @property
    def schema(self) -> StructType | None:
        """The declared schema, or ``None`` if the table does not exist yet."""
        if self._schema is None and (
            latest_file := self._definitions.last_match("*.json")
        ):
            definition = json.loads(latest_file.read_text())
            if definition["layout"] != self._layout:
                raise ValueError(
                    f"{self.name} is laid out as {definition['layout']}, not as {self._layout}"
                )
            self._schema = StructType.fromJson(definition["schema"])
        return self._schema

    @property
    def _layout(self) -> dict:
        return {"levels": self.levels, "buckets": self.buckets, "keys": self.bucket_by}

    def declare(self, schema: StructType, replace: bool = False) -> None:
        """Create the table or add new columns to its schema. Changing existing columns requires ``replace``."""
        current_schema = self.schema
        if current_schema is None and self.data.last_match("*"):
            raise ValueError(
                f"{self.data.path} holds files that do not belong to a table"
            )
        fields = (
            {} if replace else {field.name: field for field in current_schema or ()}
        )
        for field in schema.toNullable():
            table_field = fields.setdefault(
                field.name, StructField(field.name, field.dataType)
            )
            if table_field.dataType.simpleString() != field.dataType.simpleString():
                raise ValueError(
                    f"{self.name}.{field.name} is of type {table_field.dataType.simpleString()}"
                )
        new_schema = StructType(list(fields.values()))
        if new_schema != current_schema:
            latest_file = self._definitions.last_match("*.json")
            version = (
                int(latest_file.name.removesuffix(".json")) + 1 if latest_file else 1
            )
            self.data.make_folder()
            definition = {"layout": self._layout, "schema": new_schema.jsonValue()}
            (self._definitions / f"{version:06d}.json").write_text(
                json.dumps(definition)
            )
            self._schema = new_schema

    def is_empty(self) -> bool:
        return (
            self.data.last_match(f"{self.levels[0]}=*" if self.levels else "[^_.]*")
            is None
        )

    def sync(self) -> None:
        """Sync the catalog entry with the data directory, if the table has a database.

        The first call lists the directory. Later calls register only the partitions written since the last sync.
        """
        if self.database:
            partitions, self._written = self._written, None
            sync_table(
                self.data,
                self.database,
                self.name,
                self._with_bucket(self.schema),
                self.levels,
                partitions,
            )
            self._written = set()

    def read(self) -> DataFrame:
        """Read the current rows, through the catalog if the table has a database."""
        if not self.database:
            return self.scan().drop(WRITE_ID_COLUMN)
        if not self.spark.catalog.tableExists(self._entry):
            self.sync()
        return read_table(self.spark, self._entry).selectExpr(*self._served_columns())

    def statement(self) -> str:
        """Return a SELECT statement for the registered table, valid until the next write."""
        return f"SELECT {', '.join(self._served_columns())} FROM {self._entry}"

    def _served_columns(self) -> list[str]:
        """Build the select list. Partition columns are decoded only if needed, as that prevents metastore pruning."""
        select_exprs = {name: sql_name(name) for name in self.schema.names}
        for name in self._text_levels:
            if self.data.last_match(
                "*=*/" * self.levels.index(name) + f"*{EMPTY_TEXT}"
            ):
                select_exprs[name] = (
                    f"{decode_partition_value_sql(select_exprs[name])} AS {select_exprs[name]}"
                )
        return list(select_exprs.values())

    def scan(
        self, filter_df: DataFrame | None = None, levels: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows with their write IDs, pruned to the partitions of ``filter_df`` on the leading ``levels``."""
        stored_df = (
            self._files_in(self.partitions(filter_df, levels), levels)
            if levels
            else self._files()
        )
        return self._from_folders(stored_df).select(*self.stored_schema.names)

    def provenance(self) -> DataFrame:
        """Read the stored rows with their write IDs and file paths."""
        df = self._files().withColumn(FILE_PATH_COLUMN, F.col("_metadata.file_path"))
        return self._from_folders(df).select(
            *self.stored_schema.names, FILE_PATH_COLUMN
        )

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(WRITE_ID_COLUMN, StringType())])

    def partitions(
        self, rows: DataFrame, levels: Sequence[str] | None = None
    ) -> set[str]:
        """Return the distinct partition labels of ``rows``. Collects one value per partition to the driver."""
        levels = self.levels if levels is None else levels
        labels_df = (
            self._to_folders(rows)
            .select(*levels)
            .distinct()
            .select(_partition_label(levels))
        )
        return {label for (label,) in labels_df.collect()}

    def append(self, rows: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Append ``rows`` as new files. With ``cluster_by``, each file holds one sorted range of those columns."""
        self._write(rows, "append", cluster_by)

    def overwrite(self, rows: DataFrame, keep_other_partitions: bool) -> None:
        """Overwrite either the partitions present in ``rows`` or the whole table."""
        self._write(
            rows,
            "overwrite",
            partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
        )
        if not keep_other_partitions:
            self._unlist_missing_partitions()

    def _write(
        self, rows: DataFrame, mode: str, cluster_by: Sequence[str] = (), **options: str
    ) -> None:
        encoded_df = self._to_folders(rows)
        sort_columns = parse_column_names([*self.levels, *cluster_by])
        repartitioned_df = (
            range_partition_and_sort(encoded_df, sort_columns)
            if cluster_by
            else rebalance_by_partition(encoded_df, self.levels)
        )
        output_df = repartitioned_df.select(
            *self._with_bucket(self.stored_schema).names
        )
        if self._written is None or not self.levels:
            write_parquet(output_df, self.data, self.levels, mode, **options)
            return
        previous_partitions, self._written, observation = (
            self._written,
            None,
            Observation(),
        )
        observed_df = output_df.observe(
            observation,
            F.collect_set(_partition_values(self.levels)).alias("partitions"),
        )
        write_parquet(observed_df, self.data, self.levels, mode, **options)
        self._written = previous_partitions.union(
            map(tuple, observation.get["partitions"])
        )

    def drop_partitions(self, labels: Collection[str]) -> None:
        """Drop partitions by overwriting them with no rows, which makes Spark remove their directories."""
        if not labels:
            return
        self.sync()
        for values in map(json.loads, labels):
            partition_clause = to_partition_clause(self.levels, values)
            with self._sql_target(values) as target:
                nulls = ", ".join(
                    "NULL"
                    for name in self.spark.table(target).columns
                    if name not in self.levels
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {target} {partition_clause} SELECT {nulls} WHERE false"
                )
        self._unlist_missing_partitions()

    def _unlist_missing_partitions(self) -> None:
        if self.database and self.levels:
            self.sync()
            self.spark.sql(f"REPAIR TABLE {self._entry} DROP PARTITIONS")

    @contextmanager
    def _sql_target(self, partition: Sequence[str | None]) -> Iterator[str]:
        """Yield the catalog table name, or a temp view if there is no database or a partition value is null.

        The view reads partition columns as strings, the only type for which SQL can specify a null partition.
        """
        if self.database and None not in partition:
            yield self._entry
            return
        view_name = f"table_{generate_unique_name()}"
        string_schema = StructType(
            [
                StructField(name, StringType())
                for name in (WRITE_ID_COLUMN, *self.levels)
            ]
        )
        self.spark.read.schema(string_schema).parquet(self.data.path).createTempView(
            view_name
        )
        try:
            yield view_name
        finally:
            self.spark.catalog.dropTempView(view_name)

    @property
    def _entry(self) -> str:
        return sql_name(self.database, self.name)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self._with_bucket(self.stored_schema)).parquet(
            self.data.path
        )

    def _files_in(self, labels: Collection[str], levels: Sequence[str]) -> DataFrame:
        """Read the given partitions, without listing the others unless ``_MOST_NAMED_FOLDERS`` is exceeded."""
        within_limit = len(labels) <= _MOST_NAMED_FOLDERS
        directories = (
            [self._folder(json.loads(label)) for label in labels]
            if within_limit
            else [self.data]
        )
        reader = self.spark.read.schema(self._with_bucket(self.stored_schema)).option(
            "basePath", self.data.path
        )
        df = reader.parquet(
            *(directory.path for directory in directories if directory.exists())
        )
        return df.filter(_partition_label(levels).isin(*labels))

    def _folder(self, partition: Partition) -> Location:
        """Return the partition directory, using the same function as Spark's writer so that escaping matches."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return self.data / "/".join(
            map(catalog_utils.getPartitionPathString, self.levels, partition)
        )

    def _with_bucket(self, schema: StructType) -> StructType:
        return (
            StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())])
            if self.buckets
            else schema
        )

    def _to_folders(self, rows: DataFrame) -> DataFrame:
        """Cast and encode partition columns for use in directory names, adding the bucket column if enabled."""
        typed_cols = {
            name: F.col(name).cast(self.schema[name].dataType)
            for name in (*self.partition_by, *self.bucket_by)
        }
        partition_cols = {name: typed_cols[name] for name in self.partition_by}
        partition_cols |= {
            name: encode_partition_value(typed_cols[name]) for name in self._text_levels
        }
        if self.buckets:
            partition_cols[BUCKET_COLUMN] = F.pmod(
                F.xxhash64(*map(typed_cols.get, self.bucket_by)), F.lit(self.buckets)
            ).cast("int")
        return rows.withColumns(partition_cols)

    def _from_folders(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: decode_partition_value(F.col(name)) for name in self._text_levels}
        )

    @property
    def _text_levels(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]


def _partition_values(levels: Sequence[str]) -> Column:
    return F.array(*(F.col(level).cast("string") for level in levels))


def _partition_label(levels: Sequence[str]) -> Column:
    return F.to_json(_partition_values(levels))
