from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tarnflow.session import clone_session, tuned
from tarnflow.storage import Location, create_scratch_folder, snapshot, write_once


def test_snapshots_are_written_to_session_checkpoint_dir(spark):
    first = snapshot(spark.range(3))
    second = first.replaced_by(first.rows.filter("id > 0"))
    assert second.folder.location.path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert second.rows.count() == 2 and not first.folder.location.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    def fail_mid_write(staging_dir: Location) -> None:
        (staging_dir / "part").write_text("half")
        raise InterruptedError

    target = Location(spark, str(tmp_path / "target"))
    with pytest.raises(InterruptedError):
        write_once(target, fail_mid_write)
    assert not target.exists()
    assert write_once(
        target, lambda staging_dir: (staging_dir / "part").write_text("whole")
    )
    assert (
        write_once(target, fail_mid_write) is None
        and (target / "part").read_text() == "whole"
    )


@pytest.mark.parametrize("moved", [0, 1, 3])
def test_retry_completes_interrupted_move_with_same_files(
    spark, lake, monkeypatch, moved
):
    def fail_after_partial_copy(source: Location, target: Location) -> None:
        Path(target.path).mkdir()
        for file in sorted(Path(source.path.removeprefix("file:")).glob("*.parquet"))[
            :moved
        ]:
            shutil.copy(file, target.path)
        raise InterruptedError

    topic = lake.topic("numbers")
    messages_df = spark.range(0, 9, 1, 3).selectExpr(
        "id AS offset",
        "0 AS partition",
        "now() AS timestamp",
        "X'00' AS key",
        "X'00' AS value",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_after_partial_copy)
        topic.mirror(messages_df, "w")
    files_before_retry = set(topic.read().inputFiles())
    for _ in range(2):
        topic.mirror(messages_df, "w")
    assert sorted(row.offset for row in topic.read().collect()) == list(range(9))
    assert len(files_before_retry) == moved and files_before_retry <= set(
        topic.read().inputFiles()
    )


def test_partial_output_without_staging_dir_is_rewritten(spark, tmp_path):
    target = Location(spark, str(tmp_path / "target"))
    (target / "first").write_text("half")
    write_once(target, lambda staging_dir: (staging_dir / "all").write_text("whole"))
    assert [entry.name for entry in target.matches("[^_]*")] == ["all"]
    assert target.parent.last_match("_unfinished-*/first").read_text() == "half"


def test_tuned_preserves_explicit_session_config_and_reverts_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with tuned(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
        cloned_session = clone_session(spark, {configured_key: "5"})
    assert spark.conf.get(unset_key, None) is None
    assert (
        cloned_session.conf.get(configured_key),
        cloned_session.conf.get(unset_key),
    ) == ("5", "3")
