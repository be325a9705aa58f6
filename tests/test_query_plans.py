"""Test physical plan properties that cannot be verified from query results alone."""

from __future__ import annotations

import re

import pytest

from tarnflow.operators.keyed import TableSpec, upsert
from tarnflow.plans.catalogue import all_runs
from tarnflow.plans.dataset import Dataset
from tests.helpers import get_physical_plan


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


def test_avro_is_decoded_once_and_envelope_filters_are_pushed_down(data):
    plan = get_physical_plan(
        data.channel("table1")
        .read()
        .filter("user_id > 5 AND kafka_partition = 1")
        .select("feature1")
    )
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "EqualTo(msg_partition,1)" in plan and "msg_key" not in plan


def test_json_is_parsed_once_in_the_jvm_with_schema_pruning(data):
    plan = get_physical_plan(data.comments.only("score").read().filter("score > 0"))
    assert plan.count("from_json") == 1 and "Python" not in plan and "body" not in plan


def test_partial_aggregation_and_group_limit_run_before_shuffle(spark, data_root):
    plan = get_physical_plan(
        all_runs()["top_posts_per_community"](spark, str(data_root / "sf0.001"))
    )
    assert (
        plan.count("Exchange") == 2
        and "partial_max" in plan
        and re.search("WindowGroupLimit.*Partial", plan)
    )


def test_scan_prunes_partitions_not_in_batch(spark, lake):
    df = spark.range(40).selectExpr("id", "string(id % 4) AS area")
    table = lake.table("rows", TableSpec("id", "id", "area")).write(df, "insert")
    scanned_df = table.files.scan(df.filter("area = '1'"), ["area"])
    assert scanned_df.count() == 10 and re.search(
        r"PartitionFilters: \[[^]]", get_physical_plan(scanned_df)
    )


def test_upsert_with_keep_newest_computes_latest_records_once(data):
    posts_df = data.table("stored_posts")
    spec = TableSpec("id", "kafka_timestamp", "subreddit")
    batch_df = data.table("post_batches").select(*posts_df.columns)
    merged_df = upsert(posts_df, batch_df, spec, keep_newest=True)
    merged_df.collect()
    plan = get_physical_plan(merged_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == 3
        and plan.count("Join ") == 1
        and plan.count("- Exchange hashpartitioning") == 1
    )
