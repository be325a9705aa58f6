from __future__ import annotations

import shlex

import pytest

from tarnflow.cli import main
from tests.comparing import assert_rows_equal


@pytest.fixture
def command(spark, lake, data_root):
    common_args = [
        "--lake",
        lake.root.path,
        "--registry",
        str(data_root / "sf0.001" / "schema_versions.parquet"),
    ]
    return lambda command_line: main([*common_args, *shlex.split(command_line)])


def test_meter_files_load_into_queryable_table(
    spark, lake, command, database, tmp_path, capsys
):
    lines = [
        "Date;Time",
        "7/3/2024;10:00:00;1.5;0.1;230;6;0;0;17",
        "7/3/2024;10:01:00;1.50;0.2;231;6;0;0;17",
        "?;?",
    ]
    (tmp_path / "meter.txt").write_text("\n".join(lines))
    command(f"publish-readings {tmp_path / 'meter.txt'} power-consumption")
    command("archive-readings power-consumption archive --trigger once")
    command(f"load-readings {lake.output('archive').path} power {database}")
    command(f"sql 'SELECT reading_date, voltage FROM {database}.power'")
    assert "|  2024-03-07|  231.0|" in capsys.readouterr().out
    assert spark.table(f"{database}.power").count() == 1


def test_seeded_topics_are_enriched_and_ingested(spark, command, database):
    command("seed table1 3000")
    command("seed table2 200 --seed 7")
    command("enrich table2 table1 joined-tables --trigger final")
    command(
        f"ingest joined-tables users user_id,event_timestamp kafka_timestamp --database {database} --trigger once"
    )
    assert_rows_equal(
        spark.sql(f"SELECT count(*), count(feature1) > 150 FROM {database}.users"),
        [(200, True)],
    )


def test_missing_options_and_unknown_runs_exit_with_helpful_errors(spark):
    with pytest.raises(SystemExit, match="--lake"):
        main(["drain", "table1", "updates"])
    with pytest.raises(SystemExit, match="ingest_posts"):
        main(["run", "no_such_run", "unused"])
