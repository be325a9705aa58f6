"""Tests for job behavior beyond the main output: rejected records, triggers, metrics and failure handling."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.analytics.audits import reconcile_ingest
from tarnflow.jobs import forum, ingest, meters, topics
from tarnflow.operators.formats import value_format
from tarnflow.operators.keyed import TableSpec
from tarnflow.sources.channels import Channel
from tarnflow.sources.forum import create_posts_channel
from tarnflow.sources.parquet import stream_parquet
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import (
    DrainTrigger,
    await_any,
    write_batches,
    write_console,
)
from tarnflow.streaming.state import BatchLog, BatchStateTable
from tarnflow.tables.buffered import BufferedTable
from tarnflow.tables.folders import BatchFolder
from tests.avro_by_hand import write_framed_record, build_record_schema
from tests.comparing import assert_rows_equal
from tests.helpers import UserTopics, at, delete_last_commits, create_df, send

# Synthetic messages: one valid, one truncated, one without a record key and one tombstone.
MIXED_VALIDITY_MESSAGES = [
    (at(1), b'{"id":"a","n":1}'),
    (at(1), b'{"id":'),
    (at(1), b'{"n":2}'),
    (at(1), None),
]


def ingest_json(lake, topic, **options) -> Job:
    schema = StructType.fromDDL("id string, n int").json()
    kwargs = {
        "keys": "id",
        "order_by": "kafka_timestamp",
        "schema": schema,
        "trigger": DrainTrigger.ONCE,
    } | options
    return ingest.ingest_topic(lake, topic, "rows", **kwargs)


def test_drain_topic_writes_avro_record_to_parquet(lake):
    schema = build_record_schema(x="int", y="boolean", z="string")
    source = Channel(lake.topic("probe"), value_format(schema, "avro"))
    send(
        source.topic,
        [
            (
                at(1),
                write_framed_record(schema, 1, {"x": 1, "y": True, "z": "test string"}),
            )
        ],
        key=b"test_key",
    )
    for _ in range(2):
        landed_df = ingest.drain_topic(lake, source, "landed").wait().read()
        assert_rows_equal(
            landed_df, [(at(1), 0, 0, b"test_key", 1, True, "test string")]
        )


def test_batch_replay_does_not_duplicate_rows_or_rejects(lake):
    topic = lake.topic("mixed")
    send(topic, MIXED_VALIDITY_MESSAGES)
    ingest_json(lake, topic, operation="insert").wait()
    delete_last_commits(lake.root.path)
    job = ingest_json(lake, topic, operation="insert").wait()
    assert_rows_equal(job.read().select("id", "n"), [("a", 1)])
    rejects_df = job.rejects().select("kafka_offset", "reason", "raw_value")
    assert_rows_equal(
        rejects_df,
        [(1, "malformed", b'{"id":'), (2, "no_id", b'{"n":2}'), (3, "tombstone", None)],
    )


def test_ingest_does_not_scan_records_to_check_for_empty_batch(
    spark, lake, monkeypatch
):
    topic = lake.topic("mixed")
    df_class = type(spark.range(0))
    is_empty_calls = []
    original_is_empty = df_class.isEmpty
    monkeypatch.setattr(
        df_class,
        "isEmpty",
        lambda df: is_empty_calls.append(df) or original_is_empty(df),
    )
    for messages in (
        MIXED_VALIDITY_MESSAGES * 2,
        [(at(2), b'{"id":"a","n":3}'), (at(2), b'{"id":"b"}')],
    ):
        send(topic, messages)
        job = ingest_json(lake, topic).wait()
    assert not is_empty_calls
    assert_rows_equal(job.read().select("id", "n"), [("a", 3), ("b", None)])
    assert job.rejects().count() == 6


def test_batches_without_valid_records_write_no_data_files(lake):
    topic = lake.topic("mixed")
    for messages in ([], MIXED_VALIDITY_MESSAGES[1:]):
        send(topic, messages)
        job = ingest_json(lake, topic).wait()
    assert not list(Path(lake.root.path, "tables").rglob("*.parquet"))
    assert job.read().isEmpty() and job.rejects().count() == 3


def test_ingest_recovers_from_crash_after_writing_rejects(lake, monkeypatch):
    def crash(*_):
        raise OSError("stopped")

    topic = lake.topic("mixed")
    send(topic, MIXED_VALIDITY_MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BufferedTable, "upsert", crash)
        ingest_json(lake, topic).wait()
    job = ingest_json(lake, topic).wait()
    assert_rows_equal(job.read().select("id", "n"), [("a", 1)])
    assert job.rejects().count() == 3


@pytest.mark.parametrize(("keep_newest", "kept"), [(True, 1), (False, 2)])
def test_out_of_order_message_overwrites_row_unless_keep_newest(
    lake, keep_newest, kept
):
    topic = replace(lake.topic("posts"), files_per_batch=1)
    send(topic, [(at(5), b'{"id":"a","n":1}')])
    time.sleep(0.05)
    send(topic, [(at(1), b'{"id":"a","n":2}')])
    assert_rows_equal(
        ingest_json(lake, topic, keep_newest=keep_newest).wait().read().select("n"),
        [(kept,)],
    )


def test_ingest_registers_queryable_table_on_startup(spark, lake, database):
    topic = lake.topic("posts")
    job = ingest_json(lake, topic, database=database, partition_by="n", trigger=0.1)
    try:
        assert spark.sql(f"SELECT * FROM {database}.rows").isEmpty()
        send(topic, MIXED_VALIDITY_MESSAGES)
        job.catch_up()
        assert_rows_equal(
            spark.sql(f"SELECT id FROM {database}.rows WHERE n = 1"), [("a",)]
        )
    finally:
        job.stop()


@pytest.mark.parametrize(
    "fault",
    [
        {"schema": None},
        {"keys": ""},
        {"order_by": ""},
        {"order_by": "x"},
        {"fmt": "xml"},
        {"operation": "x"},
    ],
)
def test_ingest_with_invalid_options_does_not_start(spark, lake, fault):
    with pytest.raises(ValueError):
        ingest_json(lake, lake.topic("posts"), **fault)
    assert not spark.streams.active


def test_query_failure_raises_and_leaves_no_active_streams(spark, lake):
    topic = lake.topic("posts")
    send(topic, MIXED_VALIDITY_MESSAGES)
    job = Job(lake, "doomed", trigger=0.1)
    spark.streams.resetTerminated()
    job.launch(
        write_batches(
            job.subscribe(create_posts_channel(topic)),
            lambda batch: 1 / 0,
            job.checkpoint,
            job.trigger,
        ),
        None,
    )
    for wait_fn in (lambda: await_any(spark), job.wait):
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            wait_fn()
    assert not spark.streams.active


def test_console_sink_prints_first_rows_of_batch(lake, capsys):
    topic = lake.topic("words")
    send(topic, [(at(1), word) for word in (b"first", b"second", b"third")])
    words_df = topic.stream().select(F.col("value").cast("string"))
    write_console(
        words_df, lake.checkpoint("console"), DrainTrigger.ONCE, shown=2
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "second" in stdout and "third" not in stdout


def test_transform_topic_reports_input_and_output_metrics(lake):
    user_topics = UserTopics(lake)
    user_topics.send(updates=[(1, 1, 0.5), (2, 1, 1.5)])
    source = user_topics.inputs.updates
    job = topics.transform_topic(
        lake,
        source,
        replace(source, topic=lake.topic("scaled")),
        trigger=DrainTrigger.ONCE,
    ).wait()
    assert job.observed() == [
        {
            "before": {"rows": 2, "least": 0.5, "mean": 1.0, "greatest": 1.5},
            "after": {"rows": 2, "least": 500.0, "mean": 1000.0, "greatest": 1500.0},
        }
    ]


def test_late_messages_are_routed_to_separate_output_with_raw_payload(lake):
    topic = lake.topic("events")
    send(
        topic,
        [
            (at(5), b"first"),
            (at(4), b"just in time"),
            (at(3.99), b"late"),
            (at(0), None),
        ],
    )
    topics.split_late_messages(lake, topic, "split", trigger=DrainTrigger.ONCE).wait()
    expected_outputs = {"on_time": [b"first", b"just in time"], "late": [b"late", None]}
    for name, values in expected_outputs.items():
        assert_rows_equal(
            BatchFolder(lake.output("split") / name).read().select("raw_value"),
            zip(values),
        )


def test_deduplicates_messages_only_within_retention_window(lake):
    source = lake.topic("noisy")
    target = lake.topic("clean")
    for messages in (
        [(at(1), b"a")],
        [(at(1.5), b"a"), (at(9), b"b")],
        [(at(9), b"a")],
    ):
        send(source, messages)
        topics.deduplicate_messages(
            lake, source, target, remember=timedelta(hours=1), trigger=DrainTrigger.ONCE
        ).wait()
    assert_rows_equal(
        target.read().select("timestamp", "value"),
        [(at(1), b"a"), (at(9), b"b"), (at(9), b"a")],
    )


def test_reconciliation_counts_messages_missing_from_table(lake):
    topic = lake.topic("posts")
    send(topic, [(at(0), b'{"id":"a"}'), *MIXED_VALIDITY_MESSAGES])
    job = ingest_json(lake, topic).wait()
    send(topic, [(at(2), b'{"id":"a"}'), (at(2), b'{"id":"b"}')])
    report_df = reconcile_ingest(
        create_posts_channel(topic), job.read(), job.rejects(), ["id"]
    )
    assert_rows_equal(
        report_df.select("messages", "stored", "superseded", "rejected", "missing"),
        [(7, 1, 1, 3, 2)],
    )


def test_quarantine_messages_is_idempotent(lake):
    topic = lake.topic("posts")
    send(topic, MIXED_VALIDITY_MESSAGES)
    for _ in range(2):
        table = forum.quarantine_messages(
            lake, [create_posts_channel(topic)], "quarantine"
        )
    assert_rows_equal(
        table.read().select("reason"), [("malformed",), ("no_id",), ("tombstone",)]
    )


def test_backfill_updates_table_and_saves_rejects(spark, lake):
    rows = [("a", at(9), "old"), ("b", at(9), "old")]
    existing_df = create_df(
        spark, rows, "id string, kafka_timestamp timestamp, title string"
    )
    table = lake.table("posts", TableSpec("id", "kafka_timestamp")).write(existing_df)
    topic = lake.topic("posts")
    send(topic, MIXED_VALIDITY_MESSAGES)
    assert_rows_equal(
        forum.backfill_table(lake, create_posts_channel(topic), table).select(
            "id", "change_type"
        ),
        [("a", "update")],
    )
    assert_rows_equal(table.read(), [("a", at(1), None), ("b", at(9), "old")])
    assert BatchFolder(lake.rejects("posts")).read().count() == 3


def test_rejected_writes_are_logged_and_saved(spark, lake, caplog):
    rows = [(1, "upsert", "a", 1), (1, "upsert", None, 2), (2, "merge", "a", 3)]
    queue_df = create_df(spark, rows, "batch_no int, write_op string, id string, n int")
    queue_df.write.parquet(lake.output("queue").path)
    stream_df = stream_parquet(lake.output("queue"), queue_df.schema)
    table = lake.table("rows", TableSpec("id", "n"))
    job = ingest.apply_write_queue(lake, stream_df, table, DrainTrigger.FINAL).wait()
    assert_rows_equal(table.read(), [("a", 1)])
    rejects_df = BatchFolder(lake.rejects(job.name)).read().select("n", "reason")
    assert_rows_equal(rejects_df, [(2, "no_key"), (3, "unsupported_operation")])
    assert "unsupported operation 'merge'" in caplog.text


@pytest.mark.parametrize(
    ("operation", "expected"), [("upsert", "a5 b1"), ("insert_overwrite", "a5 a1 b1")]
)
def test_write_queue_combines_write_split_across_micro_batches_and_rejects_late_rows(
    spark, lake, caplog, operation, expected
):
    schema = "batch_no int, write_op string, id string, n int"
    table = lake.table("rows", TableSpec("id", "n"))
    micro_batches = [
        [(1, operation, "a", 5)],
        [(1, operation, "a", 1), (1, operation, "b", 1), (2, "insert", "c", 1)],
        [(1, operation, "late", 1), (2, "insert", "d", 1)],
    ]
    for rows, trigger in zip(
        micro_batches, [DrainTrigger.ONCE, DrainTrigger.ONCE, DrainTrigger.FINAL]
    ):
        create_df(spark, rows, schema).write.mode("append").parquet(
            lake.output("queue").path
        )
        if trigger is DrainTrigger.FINAL:
            delete_last_commits(lake.root.path)
        job = ingest.apply_write_queue(
            lake, stream_parquet(lake.output("queue"), schema), table, trigger
        ).wait()
    assert_rows_equal(
        table.read().selectExpr("concat(id, n)"), zip(f"{expected} c1 d1".split())
    )
    assert_rows_equal(
        BatchFolder(lake.rejects(job.name)).read().select("id", "reason"),
        [("late", "already_applied")],
    )
    assert "arrived after its turn" in caplog.text


def test_compaction_splits_only_large_partitions_and_fails_if_output_exists(
    spark, lake
):
    archive_df = spark.range(2000).selectExpr(
        "timestamp_seconds(if(id < 1000, id, id % 10)) AS kafka_timestamp",
        "if(id < 1000, '2024-01-01', NULL) AS reading_date",
    )
    report_df = meters.compact_archive(
        archive_df, lake.output("compact"), rows_per_file=100
    )
    sizes_df = report_df.select(
        "reading_date", "rows_before", "rows_after", F.col("files_after") > 1
    )
    assert_rows_equal(
        sizes_df, [("2024-01-01", 1000, 1000, True), (None, 1000, 10, False)]
    )
    rerun_report_df = meters.compact_archive(
        lake.output("compact").read_parquet(archive_df.schema), lake.output("again")
    )
    assert rerun_report_df.filter("rows_before != rows_after").isEmpty()
    with pytest.raises(FileExistsError):
        meters.compact_archive(archive_df, lake.output("compact"))


def test_state_table_deletes_only_snapshots_from_current_run(spark, lake):
    checkpoint_dir = lake.checkpoint("job")
    BatchStateTable(checkpoint_dir).save(spark.range(1), 0)
    restarted_state = BatchStateTable(checkpoint_dir)
    for batch_id in range(4):
        restarted_state.save(
            restarted_state.added_to(spark.range(1), batch_id), batch_id
        )
    assert sorted(int(entry.name) for entry in Path(checkpoint_dir.path).iterdir()) == [
        0,
        2,
        3,
    ]
    assert restarted_state.added_to(spark.range(0), 4).count() == 4


def test_batch_log_compacts_consecutive_batches_and_handles_replay(spark, lake):
    log_dir = lake.checkpoint("log")
    log = BatchLog(log_dir, spark.range(0).schema, merge_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4):
        log.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert len(log_dir.matches("0*")) == 3
    assert_rows_equal(log.through(4), zip(range(5)))
    assert_rows_equal(log.through(4, since=3), [(3,), (4,)])
