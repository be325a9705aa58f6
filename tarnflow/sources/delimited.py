"""Readers for delimited text files with one header line. Columns are mapped by position."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnflow.operators.transforms import evaluate_once
from tarnflow.storage import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id, line_no, line_text``, with lines numbered from 1 in each file.

    Large files are read in splits. Each split numbers its own lines, and only the per-split line
    counts are combined to convert those numbers to file-level line numbers.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(
            "file_id",
            "split",
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(split_offsets, ["file_id", "split"]).select(
        "file_id", line_no.alias("line_no"), "line_text"
    )


def split_into_columns(
    lines: DataFrame, columns: Sequence[str], sep: str = ";"
) -> DataFrame:
    """Drop each file's header line and add one string column per field.

    Lines are split on every separator, and one pair of enclosing double quotes is stripped from each field.
    Missing fields are null, empty fields stay empty and extra fields are ignored.
    """
    data_lines = lines.filter(F.col("line_no") != 1)
    tokenized_df = evaluate_once(
        data_lines, "_fields", F.split("line_text", re.escape(sep), len(columns) + 1)
    )
    fields = {
        name: _unquote(F.get("_fields", position))
        for position, name in enumerate(columns)
    }
    return tokenized_df.withColumns(fields).drop("_fields")


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";"
) -> DataFrame:
    """Read delimited files into string ``columns``, keeping ``file_id``, ``line_no`` and ``line_text``."""
    return split_into_columns(read_lines(spark, path), columns, sep)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(
        field
    )
