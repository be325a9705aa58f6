"""Manage databases, tables and views in the session catalog.

Tables are registered as external, so the catalog references their locations but never manages their data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.session import tuned
from tarnflow.storage import Location

Partition = Sequence[str | None]
"""The string value of each partition column."""

_PARTITIONS_PER_STATEMENT = 100


def sql_name(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def to_sql_literal(value: str | None) -> str:
    """Return a SQL literal, escaping characters that could end the string or trigger variable substitution."""
    if value is None:
        return "NULL"
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def to_partition_clause(partition_columns: Sequence[str], partition: Partition) -> str:
    """Build the SQL ``PARTITION`` clause for one partition."""
    assignments = (
        f"{sql_name(column)} = {to_sql_literal(value)}"
        for column, value in zip(partition_columns, partition, strict=True)
    )
    return f"PARTITION ({', '.join(assignments)})"


def create_database(
    spark: SparkSession, name: str, location: Location | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {to_sql_literal(location.uri)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(name)}{location_clause}")


def list_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """List every ``database_name``, or every ``table_name`` in ``database`` if given."""
    if database is None:
        return spark.sql("SHOW DATABASES").toDF("database_name")
    tables_df = spark.sql(f"SHOW TABLES IN {sql_name(database)}").filter(
        "NOT isTemporary"
    )
    return tables_df.selectExpr("namespace AS database_name", "tableName AS table_name")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read ``database.table``, so that writes from other sessions are visible."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def count_partition_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return the ``row_count`` of each ``partition`` (an array of strings), reading through the catalog."""
    name = sql_name(database, table)
    partition_columns = _describe_table(spark, name).get("partition_columns", [])
    return (
        read_table(spark, name)
        .groupBy(*partition_columns)
        .count()
        .select(
            F.lit(database).alias("database_name"),
            F.lit(table).alias("table_name"),
            F.array(*(F.col(column).cast("string") for column in partition_columns))
            .cast("array<string>")
            .alias("partition"),
            F.col("count").alias("row_count"),
        )
    )


def sync_table(
    location: Location,
    database: str,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    written_partitions: Collection[Partition] | None = None,
) -> None:
    """Register or refresh ``database.table`` over a Parquet folder, creating the database if needed.

    An existing external table with a different location or schema is replaced, and its files are kept.
    Pass ``written_partitions`` (those written since the last sync) to skip partition discovery when
    the table definition is unchanged.
    """
    spark = location.spark
    name = sql_name(database, table)
    columns = ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
        if partition_by
        else ""
    )
    definition = f"({columns}) USING parquet {partition_clause} LOCATION {to_sql_literal(location.uri)}"
    create_database(spark, database)
    is_new = not _reconcile_catalog_entry(spark, name, definition)
    if is_new:
        spark.sql(
            f"CREATE TABLE {name} {definition} TBLPROPERTIES (definition = {to_sql_literal(_digest(definition))})"
        )
    if partition_by and (is_new or written_partitions is None):
        with tuned(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.catalog.recoverPartitions(name)
    else:
        for chunk in batched(written_partitions or (), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                to_partition_clause(partition_by, partition) for partition in chunk
            )
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        spark.catalog.refreshTable(name)


def sync_view(spark: SparkSession, database: str, view: str, statement: str) -> None:
    """Define ``database.view`` as ``statement``, replacing an external table or a view created by this module."""
    name = sql_name(database, view)
    if not _reconcile_catalog_entry(spark, name, statement, replaces_view=True):
        properties = (
            f"TBLPROPERTIES (definition = {to_sql_literal(_digest(statement))})"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {name} {properties} AS {statement}")


def _reconcile_catalog_entry(
    spark: SparkSession, name: str, definition: str, replaces_view: bool = False
) -> bool:
    """Return whether the entry is up to date. Drop a stale entry, unless it is a view that the caller will replace."""
    if not spark.catalog.tableExists(name):
        return False
    metadata = _describe_table(spark, name)
    stored_digest = metadata.get("table_properties", {}).get("definition")
    if stored_digest == _digest(definition):
        return True
    is_own_view = stored_digest and metadata["type"] == "VIEW"
    if metadata["type"] != "EXTERNAL" and not is_own_view:
        raise ValueError(f"{name} already names a table or view that the catalog owns")
    if not (is_own_view and replaces_view):
        spark.sql(f"DROP {'VIEW' if is_own_view else 'TABLE'} {name}")
    return False


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
