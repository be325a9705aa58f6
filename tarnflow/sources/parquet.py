"""Batch and streaming readers for Parquet files and directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.storage import Location


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, discovering partition columns from directory names.

    Pass ``schema`` for partitioned data: otherwise type inference turns ``00417`` into a number and
    ``2024-03-07`` into a date.
    """
    return (
        Location(spark, path).read_parquet(schema)
        if schema
        else spark.read.parquet(path)
    )


def stream_parquet(
    source: Location, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream a growing directory or a single file from the beginning."""
    # The file source accepts only directories and globs, so wrap a single file name in a glob.
    path = (
        (source.parent / f"{{{source.name}}}").path if source.is_file() else source.path
    )
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return (
        source.spark.readStream.schema(schema).options(**reader_options).parquet(path)
    )
