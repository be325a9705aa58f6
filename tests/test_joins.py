"""Tests for the ordered, full outer, stream-static and as-of joins on batch DataFrames."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tarnflow.operators import joins
from tarnflow.operators.joins import ONE_HOUR, RangeJoin
from tarnflow.operators.keyed import latest_by_key
from tarnflow.operators.skew import HotKeys
from tarnflow.session import clone_session
from tests.comparing import assert_rows_equal
from tests.helpers import at, create_df

SCHEMA = "user int, time timestamp, feature int"
JOIN_KEYS = ["user"]


def features(joined_df):
    return joined_df.select("left.feature", "right.feature")


def test_each_join_type_returns_expected_rows(spark):
    updates_df = create_df(
        spark, [(1, at(1), 10), (1, at(2), 11), (2, at(5), 20), (4, at(1), 40)], SCHEMA
    )
    events_df = create_df(
        spark, [(1, at(3), 100), (2, at(4), 200), (3, at(3), 300)], SCHEMA
    )
    ordered_df = joins.join_streams_ordered(events_df, updates_df, JOIN_KEYS, "time")
    assert_rows_equal(
        features(ordered_df), [(100, 10), (100, 11), (200, None), (300, None)]
    )
    full_df = joins.join_streams_full(events_df, updates_df, JOIN_KEYS)
    assert_rows_equal(
        features(full_df), [(100, 10), (100, 11), (200, 20), (300, None), (None, 40)]
    )
    assert_rows_equal(
        full_df.select(joins.coalesce_key("user")), [(1,), (1,), (2,), (3,), (4,)]
    )
    enriched_df = joins.join_stream_static(
        events_df, latest_by_key(updates_df, JOIN_KEYS, ["time"]), JOIN_KEYS
    )
    assert_rows_equal(features(enriched_df), [(100, 11), (200, 20), (300, None)])
    asof_df = joins.join_stream_asof(events_df, updates_df, JOIN_KEYS, ["time"])
    assert_rows_equal(features(asof_df), [(100, 11), (200, None), (300, None)])


def test_flatten_join_prefixes_only_ambiguous_columns(spark):
    events_df = create_df(spark, [(1, 2)], "user int, a int")
    updates_df = create_df(spark, [(1, 3)], "user int, b int")
    flattened_df = joins.flatten_join(
        joins.join_stream_static(events_df, updates_df, JOIN_KEYS), "event", "update"
    )
    assert flattened_df.first().asDict() == {
        "update_user": 1,
        "b": 3,
        "event_user": 1,
        "a": 2,
    }


def generate_skewed_rows(seed: int, user_ids: list) -> list[tuple]:
    """Generate rows with exact duplicates, null keys and timestamps, and many timestamps exactly one hour apart."""
    rng = random.Random(seed)
    timestamps = [None, *(at(rng.randrange(90)) for _ in range(25))]
    return [
        (rng.choice(user_ids), rng.choice(timestamps), rng.randrange(2))
        for _ in range(120)
    ]


LEFT = generate_skewed_rows(1, [1, 1, 1, 2, 3, 3, 3, 4, 4, None])
RIGHT = generate_skewed_rows(2, [1, 2, 2, 2, 3, 3, 3, 5, 5, None])


@pytest.mark.parametrize(
    "join",
    [
        RangeJoin.ordered(JOIN_KEYS, "time"),
        RangeJoin.ordered(JOIN_KEYS, "time", lookback=ONE_HOUR),
        RangeJoin.full(JOIN_KEYS),
        RangeJoin.full(JOIN_KEYS, "time", within=ONE_HOUR),
        RangeJoin.full(JOIN_KEYS, "time", within=timedelta(0)),
    ],
)
def test_range_join_with_split_hot_keys_matches_brute_force(spark, small_pieces, join):
    def is_within(start, end, bound) -> bool:
        return bound is None or None not in (start, end) and end - start <= bound

    def is_match(left, right) -> bool:
        in_range = is_within(right[1], left[1], join.earlier) and is_within(
            left[1], right[1], join.later
        )
        return left[0] is not None and left[0] == right[0] and in_range

    expected = [
        (*left, *right)
        for left in LEFT
        for right in [r for r in RIGHT if is_match(left, r)] or [[None] * 3]
    ]
    if join.how == "full_outer":
        expected += [
            (None, None, None, *right)
            for right in RIGHT
            if not any(is_match(left, right) for left in LEFT)
        ]
    input_dfs = [create_df(spark, rows, SCHEMA) for rows in (LEFT, RIGHT)]
    assert all(HotKeys.find(df, JOIN_KEYS) for df in input_dfs)
    assert_rows_equal(join.apply(*input_dfs).select("left.*", "right.*"), expected)


def test_asof_join_returns_entire_latest_update_even_if_value_is_null(
    spark, small_pieces
):
    def add_row_numbers(rows):
        return [
            (user, time, feature or None, n)
            for n, (user, time, feature) in enumerate(rows)
            if time
        ]

    def find_asof_update(event):
        candidates = [
            u
            for u in add_row_numbers(RIGHT)
            if u[0] == event[0] is not None and u[1] <= event[1]
        ]
        return max(
            candidates, key=lambda update: (update[1], update[3]), default=[None] * 4
        )

    input_dfs = [
        create_df(spark, add_row_numbers(rows), f"{SCHEMA}, serial int")
        for rows in (LEFT, RIGHT)
    ]
    joined_df = joins.join_stream_asof(*input_dfs, JOIN_KEYS, ["time", "serial"])
    assert_rows_equal(
        joined_df.select("left.*", "right.*"),
        [(*event, *find_asof_update(event)) for event in add_row_numbers(LEFT)],
    )


def test_salted_lookup_join_returns_one_row_per_event(spark, small_pieces):
    events_df = create_df(spark, LEFT, SCHEMA)
    feature_by_user = {1: 10, 3: 30, None: 0}
    lookup_df = create_df(spark, feature_by_user.items(), "user long, feature int")
    joined_df = joins.join_stream_static(
        events_df, lookup_df, JOIN_KEYS, HotKeys.find(events_df, JOIN_KEYS)
    )
    assert_rows_equal(
        joined_df.select("left.*", "right.feature"),
        [(*event, feature_by_user.get(event[0])) for event in LEFT],
    )


def test_key_with_few_rows_but_high_join_fanout_is_split(spark):
    df = spark.range(4_000_000).selectExpr("if(id < 15000, 0, id) AS user", "id")
    left, right = HotKeys.find_for_pairs([df, df], JOIN_KEYS)
    assert not HotKeys.find(df, JOIN_KEYS) and len(left.pieces) == 1
    assert left.beside(right).pieces[0][1] * right.beside(left).pieces[0][1] >= 8


def test_splits_every_key_that_could_overload_a_task(spark, small_pieces):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1000"})
    assert (
        len(
            HotKeys.find(
                session.range(0, 30_000, 1, 2).selectExpr("id % 300 AS user"), JOIN_KEYS
            ).pieces
        )
        == 300
    )
