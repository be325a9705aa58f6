from __future__ import annotations

import pytest

from tarnflow.jobs.ingest import publish_table
from tarnflow.tables.catalog import (
    create_database,
    list_catalog,
    count_partition_rows,
    read_table,
    to_sql_literal,
)
from tests.comparing import assert_rows_equal
from tests.helpers import create_df


def test_create_database_is_idempotent(spark, database):
    initial_databases = list_catalog(spark).collect()
    for _ in range(2):
        create_database(spark, database)
    assert_rows_equal(list_catalog(spark), [*initial_databases, (database,)])


def test_published_table_is_listed_and_readable_with_partitions(spark, lake, database):
    df = create_df(
        spark,
        [(1, "007", "a:b"), (2, "007", "a:b"), (3, None, "A:b")],
        "n int, outer string, inner string",
    )
    publish_table(
        lake, df.withColumn("outer", df["inner"]), database, "rows", ["outer", "inner"]
    )
    publish_table(lake, df, database, "rows", ["outer", "inner"])
    assert_rows_equal(list_catalog(spark, database), [(database, "rows")])
    assert_rows_equal(read_table(spark, f"{database}.rows"), df)
    partition_counts_df = count_partition_rows(spark, database, "rows").select(
        "partition", "row_count"
    )
    assert_rows_equal(partition_counts_df, [(["007", "a:b"], 2), ([None, "A:b"], 1)])


def test_republishing_updates_table_location_and_preserves_old_files(
    spark, lake, database
):
    previous = publish_table(lake, spark.range(2), database, "rows")
    publish_table(lake, spark.range(3), database, "rows")
    assert read_table(spark, f"{database}.rows").count() == 3
    assert spark.read.parquet(previous.path).count() == 2


def test_publish_does_not_replace_managed_table(spark, lake, database):
    create_database(spark, database)
    spark.range(4).write.saveAsTable(f"{database}.rows")
    with pytest.raises(ValueError, match="that the catalog owns"):
        publish_table(lake, spark.range(2), database, "rows")
    assert spark.table(f"{database}.rows").count() == 4


def test_sql_literal_round_trips_special_characters_and_null(spark):
    text = "it's \\' ${spark.app.name} \\u0041 é\n"
    assert spark.sql(
        f"SELECT {to_sql_literal(text)}, {to_sql_literal(None)}"
    ).first() == (text, None)
