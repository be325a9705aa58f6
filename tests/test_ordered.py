"""Tests for running aggregates and intervals, with and without hot key splitting."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarnflow.operators import intervals
from tarnflow.operators.ordered import (
    KeyOrder,
    last_before,
    max_before,
    next_after,
    sum_before,
)
from tarnflow.operators.skew import HotKeys, salted_lookup_join
from tests.comparing import assert_rows_equal
from tests.helpers import at, create_df


def generate_skewed_rows(hot_key) -> list[tuple]:
    rng = random.Random(3)
    keys = [hot_key, hot_key, "warm", *(f"cold{i}" for i in range(3))]
    values = [None] * 20 + [-1, 2, 7]
    return [
        (rng.choice(keys), at(rng.randrange(3)), serial, rng.choice(values))
        for serial in range(400)
    ]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_running_aggregates_with_split_keys_match_single_window(
    spark, small_pieces, hot_key
):
    df = create_df(
        spark,
        generate_skewed_rows(hot_key),
        "key string, time timestamp, serial int, value int",
    )
    key_order = KeyOrder.of(df, ["key"], ["time", "serial"])
    value_col = F.col("value")
    running_aggs = {
        "last": last_before(value_col),
        "greatest": max_before(value_col),
        "total": sum_before(value_col),
        "next": next_after(F.col("serial")),
    }
    window = Window.partitionBy("key").orderBy("time", "serial")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.last(value_col, ignorenulls=True).over(preceding_window),
        F.max(value_col).over(preceding_window),
        F.zeroifnull(F.sum(value_col).over(preceding_window)),
        F.lead("serial").over(window),
    )
    assert len(key_order.cuts) > 20
    assert_rows_equal(key_order.with_running(df, **running_aggs), expected_df)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    lookup_df = (
        spark.range(-1, 900_000).selectExpr("id AS key", "id AS value").hint("merge")
    )
    running_count_df = KeyOrder.of(df, ["key"], ["id"]).with_running(
        df, value=sum_before(F.lit(1))
    )
    for result_df in (running_count_df, salted_lookup_join(df, lookup_df, "key")):
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") < 0), F.max("value"))
            .collect()
        )
        assert (
            sum(row[1] for row in partition_stats) == 300_000
            and max(row[1] for row in partition_stats) < 150_000
        )


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(900_000).selectExpr("id % 5000 AS key", "id")
    assert not HotKeys.find(df, ["key"]) and not KeyOrder.of(df, ["key"], ["id"]).cuts


def test_trailing_windows_span_block_boundaries(spark):
    df = (
        spark.range(-300, 300)
        .filter("id % 7 != 0")
        .selectExpr("id % 2 AS key", "id AS second")
    )

    def build_window_columns(window):
        return {"recent": F.sum("second").over(window.rangeBetween(-4, 0))}

    expected_df = df.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("second"))
    )
    assert_rows_equal(
        intervals.with_trailing_windows(df, ["key"], "second", 4, build_window_columns),
        expected_df,
    )


def test_session_continues_when_inactivity_equals_gap(spark):
    gap = timedelta(minutes=30)
    just_after_gap = at(1.5) + timedelta(microseconds=1)
    events_df = create_df(
        spark,
        [(1, time) for time in (at(0), at(0.5), at(1), at(1), just_after_gap)],
        "user int, time timestamp",
    )
    slots_df = intervals.aggregate_activity_slots(
        events_df, ["user"], "time", gap, {"events": F.lit(1)}
    )
    expected = [(1, at(0), at(1), 4), (1, just_after_gap, just_after_gap, 1)]
    assert_rows_equal(
        intervals.sessionize(slots_df, ["user"], gap, ["events"]), expected
    )


def test_validity_intervals_treat_null_as_distinct_version(spark):
    changes = [
        (1, at(0), 0, 5),
        (1, at(0), 1, None),
        (1, at(1), 2, None),
        (1, at(2), 3, 5),
    ]
    changes_df = create_df(
        spark, changes, "user int, time timestamp, serial int, value int"
    )
    history_df = intervals.build_validity_intervals(
        changes_df, ["user"], ["time", "serial"], "value"
    )
    assert_rows_equal(history_df, [(1, 1, None, at(0), at(2)), (1, 2, 5, at(2), None)])
