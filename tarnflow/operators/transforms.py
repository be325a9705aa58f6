"""Row-level transforms for batch and streaming DataFrames, plus limit and top-N helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tarnflow.functions.keys import serialize_key
from tarnflow.functions.numbers import parse_number


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column without downstream filters re-evaluating its expression.

    Catalyst inlines a plain projection into every filter that it pushes down. Generator output
    is not inlined, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def scale_values(df: DataFrame, column: str, factor: float) -> DataFrame:
    """Multiply ``column`` by ``factor``, leaving other columns unchanged."""
    return df.withColumn(column, F.col(column) * factor)


def rekey(df: DataFrame, column: str) -> DataFrame:
    """Set the message ``key`` from a payload field."""
    return df.withColumn(
        "key", serialize_key(F.col(column), df.select(column).schema[0].dataType)
    )


def observe_metrics(
    df: DataFrame, name: str | Observation, *metrics: Column
) -> DataFrame:
    """Observe the row count (``rows``) and ``metrics`` without an extra pass over the data.

    For streaming queries, the metrics appear under ``name`` in each progress report.
    """
    return df.observe(name, F.count("*").alias("rows"), *metrics)


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``types``; unparseable values become null."""
    parsed_columns = [
        (
            parse_number(F.col(name))
            if dtype == "double"
            else F.col(name).try_cast(dtype)
        ).alias(name)
        for name, dtype in types.items()
    ]
    parsed_df = evaluate_once(df, "_parsed", F.struct(*parsed_columns))
    return parsed_df.select(
        *(f"_parsed.{name}" if name in types else name for name in df.columns)
    )


def drop_invalid_rows(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``types`` and drop rows where any of them is null or unparseable."""
    return parse_columns(df, types).dropna(subset=list(types))


def get_invalid_rows(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the rows that ``drop_invalid_rows`` drops, with the first ``invalid_column`` of each."""
    first_invalid_column = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in types)
    )
    return (
        parse_columns(df, types)
        .withColumn("invalid_column", first_invalid_column)
        .dropna(subset="invalid_column")
    )


def take_rows(df: DataFrame, count: int, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``count`` rows by ``order``, or arbitrary ones if unset. Each task emits at most that many."""
    return (df.orderBy(*order) if order else df).limit(count)


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
