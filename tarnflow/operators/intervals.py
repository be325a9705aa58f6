"""Per-key time interval operators: validity intervals, gaps, trailing windows and sessions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.operators.joins import microseconds
from tarnflow.operators.keyed import latest_by_key
from tarnflow.operators.ordered import (
    KeyOrder,
    last_before,
    next_after,
    sum_before,
    with_running,
)
from tarnflow.storage import materialize

# Time block length as a multiple of the window lookback, large enough that few rows are replicated.
_REACHES_PER_BLOCK = 32


def build_validity_intervals(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Convert a changelog to SCD Type 2 rows: one per version of ``value_col``, numbered from 1 per key.

    The first ``order`` column is the timestamp. Only the last change per timestamp is kept, and an
    unchanged value does not start a new version. ``valid_to`` is exclusive, and null for the current version.
    """
    time_col = order[0]
    deduplicated = materialize(
        latest_by_key(changes, [*keys, time_col], order).select(
            *keys, time_col, value_col
        )
    )
    key_order = KeyOrder.of(deduplicated, keys, [time_col])
    with_previous = key_order.with_running(
        deduplicated, previous=last_before(F.struct(value_col))
    )
    version_starts = with_previous.filter(
        ~F.col("previous").eqNullSafe(F.struct(value_col))
    ).drop("previous")
    versions = key_order.with_running(
        version_starts,
        earlier=sum_before(F.lit(1)),
        valid_to=next_after(F.col(time_col)),
    )
    version_no = (F.col("earlier") + 1).alias("version_no")
    return versions.select(
        *keys, version_no, value_col, F.col(time_col).alias("valid_from"), "valid_to"
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Find gaps longer than ``step`` between each key's consecutive timestamps, and count their ``missing_steps``."""
    timestamps = materialize(
        df.select(*keys, F.col(time_col).alias("gap_end")).distinct()
    )
    spans = with_running(
        timestamps, keys, ["gap_end"], gap_start=last_before(F.col("gap_end"))
    )
    steps = F.ceil(
        (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / microseconds(step)
    )
    return spans.filter(steps > 1).select(
        *keys, "gap_start", "gap_end", (steps - 1).alias("missing_steps")
    )


def with_trailing_windows(
    df: DataFrame,
    keys: Sequence[str],
    seconds_col: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns whose range frames over ``seconds_col`` extend at most ``lookback_seconds`` back.

    Rows are partitioned into time blocks that are processed independently. Each block includes a
    copy of the last ``lookback_seconds`` of the previous block.
    """
    block_seconds = lookback_seconds * _REACHES_PER_BLOCK
    primary_block = F.floor(F.col(seconds_col) / block_seconds)
    last_block = F.floor((F.col(seconds_col) + lookback_seconds) / block_seconds)
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_block))
    )
    windowed = replicated.withColumns(
        build_columns(Window.partitionBy(*keys, "_block").orderBy(seconds_col))
    )
    return windowed.filter(F.col("_block") == primary_block).drop("_block")


def aggregate_activity_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate each key's events into tumbling windows (``slot``) of length ``gap``.

    Events in one slot always belong to the same session, so the aggregates can be sessionized
    instead of the raw events. Even a hot key produces at most one row per slot.
    """
    slot = F.floor(F.unix_micros(time_col) / microseconds(gap)).alias("slot")
    spans = events.select(
        *keys,
        slot,
        F.col(time_col).alias("session_start"),
        F.col(time_col).alias("session_end"),
        *(expr.alias(name) for name, expr in sum_exprs.items()),
    )
    return merge_spans(spans, [*keys, "slot"], list(sum_exprs))


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's spans into one, from the earliest start to the latest end, summing ``sum_cols``."""
    return spans.groupBy(*group_cols).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def sessionize(
    slots: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge ``aggregate_activity_slots`` output into sessions. Inactivity of exactly ``gap`` does not end a session."""
    window = Window.partitionBy(*keys).orderBy("slot")
    inactivity_micros = F.unix_micros("session_start") - F.lag(
        F.unix_micros("session_end")
    ).over(window)
    flagged = slots.withColumn("_is_new", inactivity_micros > microseconds(gap))
    with_session_id = flagged.withColumn("_session", F.count_if("_is_new").over(window))
    return merge_spans(with_session_id, [*keys, "_session"], sum_cols).drop("_session")
