"""Tests for buffered tables, which write upserts as appends."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal
from tests.helpers import create_df, run_in_parallel, get_physical_plan
from tests.test_keyed import (
    BATCH,
    SCHEMA,
    SPEC,
    EXISTING_ROWS,
    SimulatedCrash,
    compute_expected_rows,
    generate_random_rows,
)


def create_buffered_table(lake, name="rows", spec=SPEC, database=None, **options):
    return lake.buffered_table(name, spec, database, **options).create(
        StructType.fromDDL(SCHEMA)
    )


def count_rows_per_file(lake) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(lake.root.path).rglob("*.parquet")
    }


def test_all_layouts_apply_successive_upserts_across_compactions(spark, lake, database):
    layouts = {
        "newest_by_name": ("area,year", database, True),
        "latest_by_name": ("area", database, False),
        "newest_flat": ("", None, True),
    }

    def verify_layout(name: str) -> None:
        partition_by, target_database, keep_newest = layouts[name]
        rng = random.Random(name)
        expected = []
        spec = replace(SPEC, partition_by=partition_by)
        table = create_buffered_table(
            lake, name, spec, target_database, keep_newest=keep_newest, compact_every=3
        )
        for batch_size in (3, 12, 0, 12, 12, 12):
            batch = generate_random_rows(rng, batch_size)
            expected = compute_expected_rows(
                expected, batch, "upsert", spec, keep_newest
            )
            table.upsert(create_df(spark, batch, SCHEMA))
            assert_rows_equal(
                (
                    spark.sql(f"SELECT * FROM {database}.{name}")
                    if target_database
                    else table.read()
                ),
                expected,
            )

    for future in run_in_parallel(verify_layout, layouts).values():
        future.result()


def test_small_batch_appends_only_its_rows_and_empty_batch_is_noop(
    spark, lake, database
):
    table = create_buffered_table(lake, database=database)
    table.upsert(
        create_df(
            spark, [(str(n), f"area{n % 6}", 1, 1, n) for n in range(5000)], SCHEMA
        )
    )
    initial_row_counts = count_rows_per_file(lake)
    table.upsert(create_df(spark, [], SCHEMA))
    assert count_rows_per_file(lake) == initial_row_counts
    for _ in range(2):
        table.upsert(
            create_df(
                spark, [(str(n), f"area{n % 6}", 1, 2, n) for n in range(100)], SCHEMA
            ),
            "second",
        )
    assert (
        initial_row_counts.items() <= count_rows_per_file(lake).items()
        and sum(count_rows_per_file(lake).values()) == 5100
    )
    assert_rows_equal(
        spark.sql(f"SELECT count(*), count_if(version = 2) FROM {database}.rows"),
        [(5000, 100)],
    )

    plan = get_physical_plan(
        spark.sql(f"SELECT * FROM {database}.rows WHERE area = 'area1'")
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*area#\d+ = area1", plan)
        and "RLIKE" not in plan
    )


def test_interrupted_compaction_leaves_rows_unchanged(spark, lake, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    table = (
        create_buffered_table(lake)
        .upsert(create_df(spark, EXISTING_ROWS, SCHEMA))
        .upsert(create_df(spark, BATCH, SCHEMA))
    )
    monkeypatch.setattr(table.recent, "overwrite", crash)
    with pytest.raises(SimulatedCrash):
        table.compact()
    expected = compute_expected_rows(EXISTING_ROWS, BATCH, "upsert", keep_newest=True)
    assert_rows_equal(create_buffered_table(lake).read(), expected)
    assert_rows_equal(create_buffered_table(lake).compact().stored.read(), expected)
