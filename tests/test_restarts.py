"""Test that final streaming results do not depend on batch boundaries or crash timing."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tarnflow.jobs.enrichment import enrich_topic, upsert_enriched
from tarnflow.plans.dataset import Dataset
from tarnflow.plans.users.flows import get_user_topics
from tarnflow.streaming.sinks import DrainTrigger
from tests.comparing import assert_rows_equal, stated
from tests.helpers import at, delete_last_commits

NUM_PARTS = 3


def split_evenly(table: pa.Table) -> list[pa.Table]:
    part_size = len(table) // NUM_PARTS + 1
    return [table.slice(part * part_size, part_size) for part in range(NUM_PARTS)]


def split_by_offset(table: pa.Table) -> list[pa.Table]:
    return split_evenly(table.sort_by("msg_offset"))


def split_by_timestamp(table: pa.Table) -> list[pa.Table]:
    ts = pc.field("msg_timestamp").cast(pa.timestamp("us"))
    return [
        table.filter(predicate)
        for predicate in (ts < at(26), (ts >= at(26)) & (ts < at(30)), ts >= at(30))
    ]


def split_by_batch(table: pa.Table) -> list[pa.Table]:
    return [table.filter(pc.field("batch_no") == batch_no) for batch_no in (-1, 10, 11)]


USER_TOPICS = ("table1_messages", "table2_messages")


def split_with_late_and_future_messages(table: pa.Table) -> list[pa.Table]:
    """Split into parts three days apart, each with some messages 36 hours late and one years in the future."""

    def shift_timestamps(rows: pa.Table, part: int) -> pa.Table:
        shift_days = [
            3 * part - 1.5 * (index % 7 == 0) + 1000 * (index == 1)
            for index in range(len(rows))
        ]
        timestamps = pc.add(
            rows["msg_timestamp"],
            pa.array([timedelta(days=shift) for shift in shift_days]),
        )
        return rows.set_column(
            rows.schema.get_field_index("msg_timestamp"), "msg_timestamp", timestamps
        )

    timestamped_rows = table.filter(
        pc.field("msg_timestamp").cast(pa.timestamp("us")) > at(0)
    )
    return [
        shift_timestamps(rows, part)
        for part, rows in enumerate(split_by_offset(timestamped_rows))
    ]


def test_enriched_topic_and_table_match_batch_results_across_restarts(
    spark, awkward_dir, tmp_path, lake, database
):
    data_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=lambda *_: [f"{t}.parquet" for t in USER_TOPICS],
    )
    dataset = Dataset(spark, str(data_dir))
    published_counts = []
    dataset.lake = lake
    target = dataset.new_channel("joined-tables")
    for part, trigger in enumerate(
        [DrainTrigger.ONCE, DrainTrigger.ONCE, DrainTrigger.FINAL]
    ):
        for table in USER_TOPICS:
            (data_dir / f"{table}.parquet").mkdir(exist_ok=True)
            rows = split_with_late_and_future_messages(
                pq.read_table(awkward_dir / f"{table}.parquet")
            )[part]
            pq.write_table(rows, data_dir / f"{table}.parquet" / f"{part}.parquet")
        if trigger is DrainTrigger.FINAL:
            delete_last_commits(lake.root.path)
        published_counts.append(
            enrich_topic(lake, get_user_topics(dataset), target, trigger=trigger)
            .wait()
            .read()
            .count()
        )
        users_df = (
            upsert_enriched(lake, target, "users", database, trigger=DrainTrigger.ONCE)
            .wait()
            .read()
        )
    assert published_counts[0] < published_counts[1] < published_counts[2]
    for rows, statement in (
        (target.read(), "enrich_topic"),
        (users_df, "enrich_then_upsert"),
    ):
        expected = stated(data_dir, statement)
        common_columns = [name for name in expected.columns if name in rows.columns]
        assert_rows_equal(
            rows.select(*common_columns), expected.select(*common_columns).fetchall()
        )
