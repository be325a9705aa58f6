"""Tests for the six write operations, both as pure DataFrame transformations and on persisted tables."""

from __future__ import annotations

import random
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnflow.operators.keyed import OPERATIONS, TableSpec, upsert
from tarnflow.tables import partitioned
from tarnflow.tables.partitioned import PartitionedTable
from tests.brute_force import apply_reference_write
from tests.comparing import assert_rows_equal
from tests.helpers import create_df, run_in_parallel

SCHEMA = "id string, area string, year int, version long, serial int"
COLUMNS = ["id", "area", "year", "version", "serial"]
SPEC = TableSpec(keys="id", order_by="version,serial", partition_by="area")
EXISTING_ROWS = [
    ("a", "x", 1, 5, 1),
    ("b", "x", 1, 5, 2),
    ("a", "y", 1, 5, 3),
    ("c", None, 1, 5, 4),
]
BATCH = [("a", "x", 2, 1, 5), ("a", "y", 2, 9, 6), ("d", "z", 2, 1, 7)]


class SimulatedCrash(Exception):
    pass


def as_dicts(rows: list[tuple]) -> list[dict]:
    return [dict(zip(COLUMNS, row)) for row in rows]


def compute_expected_rows(
    existing_rows, batch, operation, spec=SPEC, keep_newest=False
) -> list[tuple]:
    return list(
        map(
            itemgetter(*COLUMNS),
            apply_reference_write(
                as_dicts(existing_rows), as_dicts(batch), operation, spec, keep_newest
            ),
        )
    )


def generate_random_rows(rng: random.Random, num_rows: int) -> list[tuple]:
    column_values = (
        ["a", "A", ""],
        ["x", "X", "007", "it's ${a}\\/", "", None],
        [1, None],
        [1, 2, None],
        range(10**6),
    )
    return [
        tuple(rng.choice(values) for values in column_values) for _ in range(num_rows)
    ]


def list_data_files(table) -> set[str]:
    data_dir = Path(table.files.data.path)
    return {str(file.relative_to(data_dir)) for file in data_dir.rglob("*.parquet")}


@pytest.mark.parametrize("partition_by", ["", "area,year"])
@pytest.mark.parametrize("operation", OPERATIONS)
def test_pure_operations_match_brute_force(spark, operation, partition_by):
    rng = random.Random(operation)
    spec = replace(SPEC, partition_by=partition_by)
    existing_rows = generate_random_rows(rng, 60)
    for batch in (generate_random_rows(rng, 12), []):
        result_df = OPERATIONS[operation](
            create_df(spark, existing_rows, SCHEMA),
            create_df(spark, batch, SCHEMA),
            spec,
        )
        assert_rows_equal(
            result_df, compute_expected_rows(existing_rows, batch, operation, spec)
        )


def test_upsert_overwrites_newer_row_unless_keep_newest(spark):
    existing_df = create_df(spark, EXISTING_ROWS[:1], SCHEMA)
    batch_df = create_df(spark, BATCH[:1], SCHEMA)
    assert_rows_equal(upsert(existing_df, batch_df, SPEC), BATCH[:1])
    assert_rows_equal(
        upsert(existing_df, batch_df, SPEC, keep_newest=True), EXISTING_ROWS[:1]
    )


def test_write_sequence_matches_brute_force_for_every_table_layout(
    spark, lake, database
):
    layouts = {
        "flat": ("", None, 0),
        "flat_buckets": ("", database, 3),
        "one_level": ("area", None, 0),
        "two_levels": ("area,year", database, 0),
        "level_and_buckets": ("area", database, 2),
        "unregistered_buckets": ("year", None, 2),
    }
    writes = [
        ("upsert", 40),
        ("insert", 20),
        ("delete", 25),
        ("bulk_insert", 30),
        ("insert_overwrite", 3),
    ]
    writes += [
        ("upsert", 15),
        ("delete_partition", 0),
        ("delete_partition", 4),
        ("upsert", 5),
    ]

    def check_layout(name: str) -> None:
        partition_by, table_database, buckets = layouts[name]
        rng, expected = random.Random(name), []
        table = lake.table(
            name, replace(SPEC, partition_by=partition_by), table_database, buckets
        )
        for index, (operation, batch_size) in enumerate(writes):
            batch = generate_random_rows(rng, batch_size)
            keep_newest = index == 5
            expected = compute_expected_rows(
                expected, batch, operation, table.spec, keep_newest
            )
            assert_rows_equal(
                table.write(
                    create_df(spark, batch, SCHEMA), operation, keep_newest=keep_newest
                ).read(),
                expected,
            )

    for future in run_in_parallel(check_layout, layouts).values():
        future.result()


@pytest.mark.parametrize("operation", OPERATIONS)
def test_write_preserves_unaffected_files_and_drops_empty_partitions(
    spark, lake, database, operation
):
    table = lake.table("rows", SPEC, database).write(
        create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
    )
    unaffected_files = {
        file for file in list_data_files(table) if not file.startswith("area=y")
    }
    table.write(create_df(spark, BATCH[1:2], SCHEMA), operation)
    assert unaffected_files <= list_data_files(table)
    catalog_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {database}.rows").collect()
    }
    should_exist = not operation.startswith("delete")
    assert (
        ("area=y" in catalog_partitions)
        == Path(table.files.data.path, "area=y").exists()
        == should_exist
    )


@pytest.mark.parametrize(
    "operation", ["upsert", "insert", "bulk_insert", "insert_overwrite"]
)
def test_incremental_write_lists_and_registers_only_affected_partitions(
    spark, lake, database, operation
):
    table = lake.table("rows", SPEC, database).write(
        create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
    )
    # Add a corrupt partition directory: a full scan would fail on it, and a table repair would register it.
    (table.files.data / "area=stray/deeper=1/part.parquet").write_text("not Parquet")
    batch = [*BATCH, ("e", "{a,b}*[?]%20 é", 2, 1, 8)]
    for rows in (batch, []):
        table.write(create_df(spark, rows, SCHEMA), operation)
        assert_rows_equal(
            table.read(), compute_expected_rows(EXISTING_ROWS, batch, operation)
        )
    assert_rows_equal(
        table.files.scan(create_df(spark, batch[-1:], SCHEMA), ["area"]).select(
            *COLUMNS
        ),
        batch[-1:],
    )


def test_write_exceeding_partition_path_limit_preserves_existing_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(partitioned, "_MOST_NAMED_FOLDERS", 1)
    table = lake.table("rows", SPEC).write(
        create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
    )
    assert_rows_equal(
        table.write(create_df(spark, BATCH, SCHEMA)).read(),
        compute_expected_rows(EXISTING_ROWS, BATCH, "upsert"),
    )


def test_inserts_followed_by_compaction_match_upsert_with_keep_newest(spark, lake):
    table = lake.table("rows", SPEC)
    for rows in (EXISTING_ROWS, BATCH, BATCH[:1]):
        table.write(create_df(spark, rows, SCHEMA), "insert")
    expected = compute_expected_rows(EXISTING_ROWS, BATCH, "upsert", keep_newest=True)
    files_without_duplicates = {
        file for file in list_data_files(table) if file.startswith("area=z")
    }
    assert_rows_equal(table.read_latest(), expected)
    assert_rows_equal(table.compact().read(), expected)
    assert files_without_duplicates and files_without_duplicates <= list_data_files(
        table
    )


@pytest.mark.parametrize("operation", ["upsert", "delete"])
def test_empty_batch_rewrites_no_files(spark, lake, operation):
    table = lake.table("rows", replace(SPEC, partition_by="")).write(
        create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
    )
    files_before = list_data_files(table)
    assert (
        list_data_files(table.write(create_df(spark, [], SCHEMA), operation))
        == files_before
    )


def test_upsert_rewrites_only_affected_bucket(spark, lake):
    rows = [(str(i), "x", 1, 1, i) for i in range(200)]
    table = lake.table("rows", SPEC, buckets=8).write(create_df(spark, rows, SCHEMA))
    files_before = list_data_files(table)
    table.write(create_df(spark, [("7", "x", 1, 2, 0)], SCHEMA))
    assert (
        len(files_before) == 8
        and len(files_before - list_data_files(table)) == 1
        and table.read().count() == 200
    )


def test_retry_is_idempotent_when_write_crashes_after_saving_files(
    spark, lake, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    def check_retry(operation: str) -> None:
        table = lake.table(operation, SPEC).write(
            create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
        )
        monkeypatch.setattr(table.files, "sync", crash)
        with pytest.raises(SimulatedCrash):
            table.write(create_df(spark, BATCH, SCHEMA), operation, write_id="w")
        for _ in range(2):
            reopened_table = lake.table(operation, SPEC).write(
                create_df(spark, BATCH, SCHEMA), operation, write_id="w"
            )
            assert_rows_equal(
                reopened_table.read(),
                compute_expected_rows(EXISTING_ROWS, BATCH, operation),
            )

    for future in run_in_parallel(check_retry, OPERATIONS).values():
        future.result()


@pytest.mark.parametrize("partition_by", ["", "area"])
def test_recovers_rows_after_crash_during_partition_overwrite(
    spark, lake, monkeypatch, partition_by
):
    spec = replace(SPEC, partition_by=partition_by)
    table = lake.table("rows", spec).write(
        create_df(spark, EXISTING_ROWS[:3], SCHEMA), "insert"
    )

    def truncate_and_crash(df, keep_other_partitions):
        PartitionedTable.overwrite(
            table.files, df.limit(0), keep_other_partitions=False
        )
        raise SimulatedCrash

    monkeypatch.setattr(table.files, "overwrite", truncate_and_crash)
    with pytest.raises(SimulatedCrash):
        table.write(create_df(spark, BATCH, SCHEMA))
    assert table.read().isEmpty()
    reopened_table = lake.table("rows", spec).write(
        create_df(spark, EXISTING_ROWS[3:], SCHEMA), "insert"
    )
    assert_rows_equal(
        reopened_table.read(),
        compute_expected_rows(EXISTING_ROWS, BATCH, "upsert", spec),
    )


def test_uncommitted_files_from_aborted_append_are_excluded(spark, lake):
    table = lake.table("rows", SPEC).write(
        create_df(spark, EXISTING_ROWS, SCHEMA), "insert"
    )
    uncommitted_dir = table.files.data / "_temporary/0/task_0_0000_m_000000"
    create_df(spark, EXISTING_ROWS, SCHEMA).write.partitionBy("area").parquet(
        uncommitted_dir.path
    )
    assert_rows_equal(
        table.write(create_df(spark, BATCH, SCHEMA), "insert").read(),
        EXISTING_ROWS + BATCH,
    )


def test_merging_sums_is_idempotent_per_write_id(spark, lake):
    table = lake.table("sums", TableSpec("id", "total"))
    for write_id, rows in [
        ("1", [("a", 1), ("b", 2)]),
        ("2", [("a", 10), ("c", 3)]),
        ("2", [("a", 10), ("c", 3)]),
    ]:
        batch_df = create_df(spark, rows, "id string, total long")
        table.merge(
            batch_df,
            lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
            write_id,
        )
    assert_rows_equal(table.read(), [("a", 11), ("b", 2), ("c", 3)])


def test_overwrite_replaces_data_partitions_and_schema(spark, lake, database):
    table = lake.table("rows", SPEC, database).overwrite(
        create_df(spark, EXISTING_ROWS, SCHEMA)
    )
    replacement_df = create_df(spark, [*BATCH[1:], ("d", "z", 2, 0, 8)], SCHEMA)
    assert_rows_equal(table.overwrite(replacement_df).read(), BATCH[1:])
    assert_rows_equal(
        spark.sql(f"SHOW PARTITIONS {database}.rows"), [("area=y",), ("area=z",)]
    )
    table.overwrite(replacement_df.drop("year"))
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {database}.rows"),
        [("a", 9, 6, "y"), ("d", 1, 7, "z")],
    )


@pytest.mark.parametrize("write_id", ["_hidden", "../outside", "a*"])
def test_rejects_invalid_write_id(spark, lake, write_id):
    with pytest.raises(ValueError, match="write id"):
        lake.table("rows", SPEC).write(
            create_df(spark, BATCH, SCHEMA), write_id=write_id
        )


def test_schema_evolution_adds_columns_but_rejects_type_and_partitioning_changes(
    spark, lake, database
):
    table = lake.table("rows", SPEC, database).write(
        create_df(spark, EXISTING_ROWS[:2], SCHEMA)
    )
    table.write(create_df(spark, BATCH[:1], SCHEMA).withColumn("note", F.lit("new")))
    assert_rows_equal(
        spark.sql(f"SELECT id, note FROM {database}.rows"), [("a", "new"), ("b", None)]
    )
    with pytest.raises(ValueError, match="year is of type int"):
        table.write(create_df(spark, BATCH, SCHEMA).withColumn("year", F.lit("text")))
    with pytest.raises(ValueError, match="laid out"):
        lake.table("rows", replace(SPEC, partition_by="year")).read()


def test_null_key_rows_are_quarantined_or_fail_the_write(spark, lake):
    null_key_row = (None, "x", 1, 1, 9)
    batch_df = create_df(spark, [*BATCH, null_key_row], SCHEMA)
    table = lake.table("lenient", SPEC, keep_rejects=True).write(batch_df)
    assert_rows_equal(table.read(), BATCH)
    assert_rows_equal(table.rejects.read(), [null_key_row])
    with pytest.raises(Exception, match="has no value in any of id"):
        lake.table("strict", SPEC).write(batch_df)


def test_overwrite_rejects_directory_with_unmanaged_files(spark, lake):
    table = lake.table("rows", SPEC)
    (table.files.data / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="do not belong"):
        table.overwrite(create_df(spark, EXISTING_ROWS, SCHEMA))
    assert (table.files.data / "notes.txt").exists()


def test_rejects_unknown_operations_and_incomplete_specs(spark, lake):
    with pytest.raises(ValueError, match="unsupported write operation 'Upsert'"):
        lake.table("rows", SPEC).write(create_df(spark, BATCH, SCHEMA), "Upsert")
    for keys, order_by in (("", "version"), ("id", None)):
        with pytest.raises(
            ValueError, match="at least one key field and one ordering field"
        ):
            TableSpec(keys, order_by)
