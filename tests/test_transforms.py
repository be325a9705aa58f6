from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tarnflow.operators import transforms
from tarnflow.operators.codec import Route, route_json_topics
from tests.comparing import assert_rows_equal
from tests.helpers import create_df


def test_valid_and_invalid_rows_are_complements(spark):
    df = create_df(
        spark,
        [("a", "1.5", "2"), ("b", "?", "x"), ("c", "1", None)],
        "id string, kw string, count string",
    )
    column_types = {"kw": "double", "count": "int"}
    assert_rows_equal(transforms.drop_invalid_rows(df, column_types), [("a", 1.5, 2)])
    assert_rows_equal(
        transforms.get_invalid_rows(df, column_types).select("id", "invalid_column"),
        [("b", "kw"), ("c", "count")],
    )


def test_observe_metrics_collects_metrics_without_changing_rows(spark):
    observation = Observation()
    observed_df = transforms.observe_metrics(
        create_df(spark, [(1, 0.5), (2, None)], "id int, kw double"),
        observation,
        F.sum("kw").alias("kw"),
    )
    assert_rows_equal(
        transforms.scale_values(observed_df, "kw", 1000), [(1, 500.0), (2, None)]
    )
    assert observation.get == {"rows": 2, "kw": 0.5}


def test_take_rows_is_deterministic_when_ordered(spark):
    df = create_df(spark, [(3,), (None,), (1,), (1,), (2,)], "n int").repartition(3)
    assert transforms.take_rows(df, 3).count() == 3
    assert_rows_equal(transforms.take_rows(df, 3, ["n"]), [(None,), (1,), (1,)])


def test_route_json_topics_routes_by_kind_for_allowed_subreddits(spark):
    record_schema = "struct<id string, subreddit string>"
    events_df = create_df(
        spark,
        [
            ("post", ("p", "a"), None),
            ("note", ("p", "a"), ("n", "a")),
            ("post", ("q", "A"), None),
            (None, None, None),
        ],
        f"kind string, post {record_schema}, note {record_schema}",
    )
    routed_df = route_json_topics(
        events_df,
        {"post": Route("post", "posts"), "note": Route("note", "notes")},
        allow=["a"],
    )
    assert_rows_equal(
        routed_df.select("topic", "key", "value"),
        [
            ("posts", b"p", b'{"id":"p","subreddit":"a"}'),
            ("notes", b"n", b'{"id":"n","subreddit":"a"}'),
        ],
    )
