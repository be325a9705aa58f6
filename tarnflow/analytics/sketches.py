"""Bounded-size summaries: approximate distinct counts, approximate percentiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.numbers import is_finite
from tarnflow.storage import snapshot

# A sketch keeps 2^14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the row count and a mergeable theta sketch of ``value_col`` for each group."""
    # Hash the values first because theta sketches ignore empty strings.
    sketch = F.theta_sketch_agg(
        F.when(F.isnotnull(value_col), F.xxhash64(value_col)), _SKETCH_BITS
    )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )


def distinct_counts(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row counts and approximate distinct counts for every group and subtotal in the ``group_cols`` cube."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return sketches.cube(*group_cols).agg(
        F.sum("rows").alias("rows"), estimate.alias("distinct")
    )


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_cols: Sequence[str],
    levels: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Compute the count and approximate percentiles (``p05``, etc.) of finite values per group and ``measure``."""
    values_df = df.unpivot(
        list(group_cols), list(measure_cols), "measure", "value"
    ).filter(is_finite(F.col("value")))
    estimates = F.percentile_approx(
        "value", [level / 100 for level in levels], _QUANTILE_ACCURACY
    )
    percentile_cols = [
        estimates[i].alias(f"p{level:02d}") for i, level in enumerate(levels)
    ]
    return values_df.groupBy(*group_cols, "measure").agg(
        F.count("*").alias("readings"), *percentile_cols
    )


def frequent_values(
    df: DataFrame, string_cols: Sequence[str], min_support: float
) -> DataFrame:
    """Return exact counts for values of ``string_cols`` that occur in at least a ``min_support`` fraction of rows.

    Counts are partially aggregated in each task, so frequent values are the cheapest to shuffle.
    """
    unpivoted_df = df.unpivot([], list(string_cols), "field_name", "field_value")
    counts_df = unpivoted_df.groupBy("field_name", "field_value").agg(
        F.count("*").alias("messages")
    )
    counts_snapshot = snapshot(counts_df, all=F.sum("messages"))
    row_count = (counts_snapshot.metrics["all"] or 0) // len(string_cols)
    frequent_df = counts_snapshot.rows.dropna().filter(
        F.try_divide("messages", F.lit(row_count)) >= min_support
    )
    return frequent_df.withColumn("total", F.lit(row_count).cast("long"))
