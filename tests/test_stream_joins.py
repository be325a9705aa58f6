"""Test watermarks, state and restarts in streaming joins."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarnflow.jobs import enrichment, joined_tables, joins
from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS
from tarnflow.operators.formats import value_format
from tarnflow.operators.joins import (
    ONE_HOUR,
    RangeJoin,
    join_stream_asof,
    join_streams_full,
    join_streams_ordered,
)
from tarnflow.plans.users.joins import join_streams_late_drop
from tarnflow.session import tuned
from tarnflow.sources.channels import Channel
from tarnflow.streaming.replay import Replay
from tarnflow.streaming.sinks import DrainTrigger, write_parquet_stream
from tests.avro_by_hand import write_framed_record, build_record_schema
from tests.awkward_data import write_tables
from tests.brute_force import compute_expected_join_losses
from tests.comparing import assert_rows_equal
from tests.helpers import UserTopics, at, delete_last_commits, get_physical_plan, send
from tests.test_keyed import SimulatedCrash

KEY, SENT = ["user_id"], "kafka_timestamp"
ORDERED_JOIN = RangeJoin.ordered(KEY, SENT)
LOOKBACK_JOIN = RangeJoin.ordered(KEY, SENT, lookback=ONE_HOUR)
FULL_INTERVAL_JOIN = RangeJoin.full(KEY, SENT, within=ONE_HOUR)


@pytest.fixture
def topics(lake) -> UserTopics:
    return UserTopics(lake)


@pytest.fixture
def target(lake) -> Channel:
    schema = build_record_schema(
        user_id="int", feature1=["null", "double"], feature2="double"
    )
    return Channel(lake.topic("enriched"), value_format(schema, "avro", 2))


def features(job):
    return job.read().select("feature2", "feature1")


def run_join_to_completion(lake, inputs, join):
    return joins.join_topics(
        lake, inputs, join, "pairs", trigger=DrainTrigger.FINAL
    ).wait()


def test_unmatched_events_wait_for_watermark_and_late_rows_are_dropped(lake, topics):
    def run_join(trigger):
        return joins.join_topics(
            lake, topics.inputs, ORDERED_JOIN, "pairs", trigger=trigger
        ).wait()

    topics.send(
        events=[(1, 3, 100.0), (2, 3, 200.0)], updates=[(1, 1, 10.0), (2, 3.5, 20.0)]
    )
    assert_rows_equal(features(run_join(DrainTrigger.ONCE)), [(100.0, 10.0)])
    topics.send(
        events=[(1, 1.5, 101.0), (3, 9, 300.0)],
        updates=[(1, 1.9, 11.0), (1, 2.1, 12.0), (4, 9, 40.0)],
    )
    assert_rows_equal(
        features(run_join(DrainTrigger.ONCE)),
        [(100.0, 10.0), (100.0, 12.0), (200.0, None)],
    )
    assert_rows_equal(
        features(run_join(DrainTrigger.FINAL)),
        [(100.0, 10.0), (100.0, 12.0), (200.0, None), (300.0, None)],
    )
    with pytest.raises(ValueError, match="closed"):
        run_join(DrainTrigger.ONCE)


@pytest.mark.parametrize(
    "join",
    [ORDERED_JOIN, LOOKBACK_JOIN, FULL_INTERVAL_JOIN],
    ids=["ordered", "lookback", "within"],
)
def test_skewed_join_matches_batch_result_after_restarts_and_replay(
    lake, topics, small_pieces, join
):
    rng = random.Random(5)

    def generate_rows(user_ids: list[int], start_hour: int) -> list[tuple]:
        return [
            (rng.choice(user_ids), start_hour + rng.randrange(-1, 24) / 2, rng.random())
            for _ in range(40)
        ]

    for start_hour, trigger in (
        (1, DrainTrigger.ONCE),
        (13, DrainTrigger.ONCE),
        (25, DrainTrigger.FINAL),
    ):
        topics.send(
            generate_rows([1] * 12 + [3] * 4 + [2, 4], start_hour),
            generate_rows([2] * 12 + [3] * 4 + [1, 5], start_hour + 3),
        )
        if trigger is DrainTrigger.FINAL:
            delete_last_commits(lake.root.path)
        job = joins.join_topics(
            lake, topics.inputs, join, "pairs", trigger=trigger
        ).wait()
    assert "[]" not in (job.state / "hot_keys.json").read_text()
    batch_df = join.settle(
        join.match_cells(
            *(channel.read().drop("kafka_key") for channel in topics.inputs.channels)
        )
    )
    assert_rows_equal(job.read(), topics.inputs.project(batch_df))


@pytest.mark.parametrize(
    "join", [LOOKBACK_JOIN, FULL_INTERVAL_JOIN], ids=["lookback", "within"]
)
def test_complete_backlog_is_joined_without_storing_matched_updates_in_state(
    lake, topics, join
):
    values = [float(number) for number in range(20)]
    topics.send(
        events=[(1, 3, 100.0), (2, 30, 200.0)],
        updates=[(1, 2.5, value) for value in values],
    )
    job = run_join_to_completion(lake, topics.inputs, join)
    assert_rows_equal(
        features(job), [*((100.0, value) for value in values), (200.0, None)]
    )
    assert (
        sum(
            state.numRowsUpdated
            for progress in job.queries[0].recentProgress
            for state in progress.stateOperators
        )
        == 2
    )


@pytest.mark.parametrize(
    "join", [LOOKBACK_JOIN, FULL_INTERVAL_JOIN], ids=["lookback", "within"]
)
def test_backlog_join_with_edge_cases_and_hot_keys_is_independent_of_finalization_time(
    lake, small_pieces, join
):
    schema = build_record_schema(user_id=["null", "int"], feature=["null", "double"])
    rng = random.Random(3)
    inputs = joins.JoinInputs(
        *(
            Channel(lake.topic(name), value_format(schema, "avro", 1))
            for name in ("a", "b")
        )
    )

    def generate_message() -> tuple:
        record = {
            "user_id": rng.choice([0] * 6 + [1, 2, None]),
            "feature": rng.choice([1.0, 2.0, None]),
        }
        return at(rng.choice([-(10**6), *range(40)])), write_framed_record(
            schema, 1, record
        )

    for channel in inputs.channels:
        messages = [generate_message() for _ in range(50)]
        # The malformed value is synthetic test data.
        send(
            channel.topic, [*messages, *messages[:10], (at(1), None), (at(1), b"\x00")]
        )
    job = run_join_to_completion(lake, inputs, join)
    assert "[]" not in (job.state / "hot_keys.json").read_text()
    for trigger in (DrainTrigger.ONCE, DrainTrigger.FINAL):
        incremental_job = joins.join_topics(
            lake, inputs, join, "closed_later", trigger=trigger
        ).wait()
    assert_rows_equal(job.read(), incremental_job.read())


@pytest.mark.parametrize("is_committed", [True, False])
def test_final_run_is_exactly_once_after_crash_before_backlog_write(
    lake, topics, monkeypatch, is_committed
):
    def crash(*_):
        raise SimulatedCrash

    topics.send(
        events=[(1, 3, 100.0), (2, 30, 200.0)], updates=[(1, 2.5, 10.0), (3, 8, 30.0)]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(joins, "write_folders", crash)
        run_join_to_completion(lake, topics.inputs, FULL_INTERVAL_JOIN)
    if is_committed:
        run_join_to_completion(lake, topics.inputs, FULL_INTERVAL_JOIN)
    delete_last_commits(lake.root.path)
    assert_rows_equal(
        features(run_join_to_completion(lake, topics.inputs, FULL_INTERVAL_JOIN)),
        [(100.0, 10.0), (200.0, None), (None, 30.0)],
    )


def test_final_run_drops_no_rows_with_single_watermark_for_late_data_and_eviction(
    spark, lake, topics
):
    topics.send(events=[(1, 3, 100.0), (2, 30, 200.0)], updates=[(1, 2.5, 10.0)])
    with tuned(spark, {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}):
        assert_rows_equal(
            features(run_join_to_completion(lake, topics.inputs, LOOKBACK_JOIN)),
            [(100.0, 10.0), (200.0, None)],
        )


def test_full_join_reconciles_replicated_rows_in_one_scan(lake, topics, monkeypatch):
    scan_counts = set()
    write_parquet = joins.write_parquet

    def spy_write_parquet(df, location, *args):
        if location.name == "settled":
            scan_counts.add(get_physical_plan(df).count("FileScan"))
        write_parquet(df, location, *args)

    monkeypatch.setattr(joins, "write_parquet", spy_write_parquet)
    # Hour 8 is a time bucket boundary, so these updates are replicated into both adjacent buckets.
    topics.send(
        events=[(1, 7.5, 100.0), (3, 8, 300.0)],
        updates=[(1, 8, 10.0), (2, 8, 20.0), (2, 8, 20.0)],
    )
    expected = [(100.0, 10.0), (300.0, None), (None, 20.0), (None, 20.0)]
    assert_rows_equal(
        features(run_join_to_completion(lake, topics.inputs, FULL_INTERVAL_JOIN)),
        expected,
    )
    assert scan_counts == {1}


def test_bundled_join_emits_each_pair_once_and_drops_only_late_rows(lake, topics):
    def run_join(trigger, join=ORDERED_JOIN):
        return joins.join_topics(
            lake, topics.inputs, join, "pairs", trigger=trigger, bundle=6 * ONE_HOUR
        ).wait()

    topics.send(
        events=[(1, 3, 100.0), (2, 3, 200.0)], updates=[(1, 1, 10.0), (2, 3.5, 20.0)]
    )
    run_join(DrainTrigger.ONCE)
    delete_last_commits(lake.root.path)
    # The watermark is now at hour 2, partway through a bundle's time window.
    events = [
        (1, 1.5, 101.0),
        (1, 2, 102.0),
        (1, 2.1, 103.0),
        (1, 7, 104.0),
        (3, 9, 300.0),
    ]
    topics.send(events, updates=[(1, 2, 11.0), (1, 2.1, 12.0), (1, 5, 13.0)])
    joined_df = features(run_join(DrainTrigger.FINAL))
    pairs = [
        (event, update) for event in (100.0, 103.0, 104.0) for update in (10.0, 12.0)
    ]
    assert_rows_equal(joined_df.dropna(), [*pairs, (104.0, 13.0)])
    assert {row.feature2 for row in joined_df.collect()} == {
        100.0,
        103.0,
        104.0,
        200.0,
        300.0,
    }
    with pytest.raises(ValueError, match="lookback"):
        run_join(DrainTrigger.FINAL, LOOKBACK_JOIN)


def test_lookback_join_evicts_expired_updates_from_state(lake, topics):
    topics.send(events=[(2, 50, 1.0)], updates=[(1, 1, 1.0), (1, 2, 1.0), (1, 50, 1.0)])
    evicted_counts = {}
    for name, join in (("ordered", ORDERED_JOIN), ("lookback", LOOKBACK_JOIN)):
        job = joins.join_topics(
            lake, topics.inputs, join, name, trigger=DrainTrigger.ONCE, spread=1
        ).wait()
        evicted_counts[name] = (
            job.queries[0].lastProgress.stateOperators[0].numRowsRemoved
        )
    assert evicted_counts == {"ordered": 0, "lookback": 2}


@pytest.mark.parametrize(
    ("operator", "options", "unmatched"),
    [
        (join_streams_ordered, {}, []),
        (join_streams_full, {"within": ONE_HOUR}, [(None, 40.0)]),
    ],
)
def test_join_operator_output_can_be_written_directly_to_sink(
    lake, topics, operator, options, unmatched
):
    topics.send(
        [(1, 8, 100.0), (3, 3, 300.0), (9, 99, 0.0)],
        [(1, 7.5, 10.0), (4, 8, 40.0), (9, 99, 0.0)],
    )
    streams = [
        channel.accept(channel.topic.stream()) for channel in topics.inputs.channels
    ]
    joined_df = operator(*streams, KEY, SENT, **options).select(
        "left.feature2", "right.feature1"
    )
    write_parquet_stream(
        joined_df, lake.output("pairs"), lake.checkpoint("pairs"), DrainTrigger.ONCE
    ).awaitTermination()
    expected = [(100.0, 10.0), (0.0, 0.0), (300.0, None), *unmatched]
    assert_rows_equal(lake.output("pairs").read_parquet(joined_df.schema), expected)


def test_full_stream_join_requires_time_bound(lake, topics):
    with pytest.raises(ValueError, match="time bound"):
        joins.join_topics(lake, topics.inputs, RangeJoin.full(KEY), "pairs")


def test_enrichment_is_independent_of_batch_boundaries_with_sufficient_grace_period(
    lake, topics, target
):
    rng, published_counts = random.Random(2), []

    def generate_rows(end_hour: int) -> list[tuple]:
        return [
            (rng.randrange(3), end_hour - rng.randrange(15), rng.random())
            for _ in range(20)
        ]

    def run_enrichment(trigger) -> None:
        enrichment.enrich_topic(
            lake, topics.inputs, target, timedelta(hours=5), trigger
        ).wait()
        published_counts.append(target.read().count())

    for events, updates in [
        (generate_rows(20), []),
        (generate_rows(25), generate_rows(20)),
        (generate_rows(30), generate_rows(25) + generate_rows(30)),
    ]:
        topics.send(events, updates)
        run_enrichment(DrainTrigger.ONCE)
    delete_last_commits(lake.root.path)
    run_enrichment(DrainTrigger.FINAL)
    assert (
        published_counts[0]
        == 0
        < published_counts[1]
        < published_counts[2]
        < published_counts[3]
        == 60
    )
    batch_df = join_stream_asof(
        *(channel.read() for channel in topics.inputs.channels),
        KEY,
        MESSAGE_ORDER_COLUMNS,
    )
    expected_df = batch_df.orderBy("left").select("left.feature2", "right.feature1")
    assert (
        target.read().orderBy("kafka_offset").select("feature2", "feature1").collect()
        == expected_df.collect()
    )


def test_enrichment_retains_history_handles_late_events_and_is_append_only(
    lake, topics, target
):
    batches = [
        (
            [(1, 10, 100.0), (2, 10, 200.0)],
            [(1, 1, 9.0), (1, 2, 10.0), (1, 9, 11.0), (3, 0, 30.0)],
        ),
        ([(1, 8.5, 101.0)], [(2, 9, 20.0)]),
        ([], [(1, 11, 12.0)]),
        ([(1, 900, 102.0), (2, 900, 201.0), (3, 900, 300.0)], []),
        ([(1, 1.5, 103.0)], []),
    ]
    for events, updates in batches:
        topics.send(events, updates)
        job = enrichment.enrich_topic(
            lake, topics.inputs, target, grace=None, trigger=DrainTrigger.ONCE
        ).wait()
    earlier_pairs = [(100.0, 11.0), (200.0, None), (101.0, 10.0)]
    later_pairs = [(102.0, 12.0), (201.0, 20.0), (300.0, 30.0)]
    assert_rows_equal(features(job), [*earlier_pairs, *later_pairs, (103.0, 9.0)])


def test_default_grace_period_waits_for_late_updates_despite_outlier_timestamp(
    lake, topics, target
):
    batches = [
        ([(1, 10, 100.0)], [(1, 1, 10.0), *((9, 9, 0.0) for _ in range(9))]),
        ([], [(2, 10**5, 20.0)]),
        ([], [(1, 9.9, 11.0)]),
        ([], [(9, 70, 0.0)] * 5),
    ]
    published = []
    for events, updates in batches:
        topics.send(events, updates)
        job = enrichment.enrich_topic(
            lake, topics.inputs, target, trigger=DrainTrigger.ONCE
        ).wait()
        published.append(features(job).collect())
    assert published == [[], [], [], [(100.0, 11.0)]]


def test_enrichment_writes_state_incrementally_without_rewriting_history(
    lake, topics, target
):
    def run_and_count_state_rows() -> dict[Path, int]:
        job = enrichment.enrich_topic(
            lake, topics.inputs, target, trigger=DrainTrigger.ONCE
        ).wait()
        return {
            file: pq.read_metadata(file).num_rows
            for file in Path(job.state.path).rglob("*.parquet")
        }

    history = [(user_id, 1, 0.0) for user_id in range(900)]
    topics.send(history, history)
    before = run_and_count_state_rows()
    topics.send([(1, 2, 0.0)], [(1, 2, 0.0)])
    after = run_and_count_state_rows()
    assert (
        before.items() <= after.items()
        and sum(after.values()) - sum(before.values()) == 2
    )


def test_join_started_on_empty_topics_still_distributes_key_across_partitions(
    lake, topics
):
    joins.join_topics(
        lake, topics.inputs, ORDERED_JOIN, "pairs", trigger=DrainTrigger.ONCE
    ).wait()
    topics.send([(1, 2, float(number)) for number in range(50)], [(1, 1, 10.0)])
    pairs_df = (
        joins.join_topics(
            lake, topics.inputs, ORDERED_JOIN, "pairs", trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )
    assert (
        pairs_df.count() == 50
        and pairs_df.select("_metadata.file_name").distinct().count() > 1
    )


def test_late_rows_from_both_topics_update_ordered_join_table(lake, topics):
    batches = [
        (
            [(1, 10, 100.0), (2, 10, 200.0)],
            [(1, 2, 10.0), (3, 1, 30.0), (3, 9.8, 31.0)],
        ),
        ([(3, 9.5, 300.0), (2, 9.5, 199.0)], [(2, 9.9, 20.0), (1, 10.5, 11.0)]),
        ([(4, 10**5, 400.0)], []),
        ([(1, 10.2, 101.0), (2, 11, 201.0), (5, 11, 500.0)], [(1, 50, 12.0)]),
    ]
    for events, updates in batches:
        topics.send(events, updates)
        job = joined_tables.ordered_join_to_table(
            lake, topics.inputs, "pairs", trigger=DrainTrigger.ONCE
        ).wait()
    assert_rows_equal(
        features(job),
        [(101.0, 10.0), (201.0, 20.0), (300.0, 30.0), (400.0, None), (500.0, None)],
    )


def test_running_lookup_join_reads_each_commit_and_stops_when_either_query_stops(
    lake, topics, database
):
    job = joined_tables.lookup_join_to_table(
        lake, topics.inputs, "lookup", "results", database, trigger=0.1
    )
    try:
        topics.send(events=[(1, 1, 100.0)])
        assert_rows_equal(features(job.catch_up()), [(100.0, None)])
        topics.send(updates=[(2, 5, 20.0)])
        job.catch_up()
        topics.send(events=[(2, 2, 200.0)])
        assert_rows_equal(features(job.catch_up()), [(100.0, None), (200.0, 20.0)])
        job.queries[-1].stop()
        assert not any(query.isActive for query in job.wait().queries)
    finally:
        job.stop()


def test_replay_emits_every_message_in_offset_order(lake, topics):
    topics.send(
        events=[(1, hour, 0.0) for hour in (1, 2, 6, 0, 7, 8)],
        updates=[(1, 3, 0.0), (1, 9, 0.0)],
    )
    replay = Replay(lake, topics.inputs.channels, interval=4 * ONE_HOUR)
    offsets_by_step = [
        sorted(row.offset for row in replay.channels[0].topic.read().collect())
        for _ in replay
    ]
    assert offsets_by_step[:2] == [[0, 1], [0, 1, 2, 3, 4]]
    for replayed, original in zip(replay.channels, topics.inputs.channels):
        assert_rows_equal(replayed.read(), original.read())


def test_replayed_join_reports_exact_watermark_drop_counts(spark, data_root, tmp_path):
    schema = build_record_schema(
        event_timestamp="long", user_id="int", feature="double"
    )

    def build_messages(*rows: tuple[int, float]) -> list[dict]:
        values = (
            write_framed_record(
                schema, 1, {"event_timestamp": 0, "user_id": user_id, "feature": 0.0}
            )
            for user_id, _ in rows
        )
        return [
            {
                "msg_offset": offset,
                "msg_partition": 0,
                "msg_timestamp": at(rows[offset][1]),
                "msg_value": value,
            }
            for offset, value in enumerate(values)
        ]

    # The last message of each topic is many hours late relative to the preceding replay steps.
    updates = build_messages((1, 1), (1, 10), (1, 20), (2, 2))
    events = build_messages((2, 3), (1, 11), (2, 21), (1, 4))
    data_dir = write_tables(
        tmp_path,
        data_root / "sf0.001",
        {"table1_messages": updates, "table2_messages": events},
    )
    report_df = join_streams_late_drop(spark, str(data_dir))
    assert report_df.columns[2:] == [
        "events_late",
        "events_dropped",
        "pairs_possible",
        "pairs_joined",
        "pairs_lost",
    ]
    assert_rows_equal(report_df, [(1, 2, 1, 1, 3, 2, 1), (2, 2, 0, 0, 2, 0, 2)])


def test_replayed_join_stores_hot_keys_in_few_state_rows(
    spark, data_root, tmp_path, small_pieces, monkeypatch
):
    schema = build_record_schema(
        event_timestamp="long", user_id="int", feature="double"
    )
    rng = random.Random(7)
    jobs, join_topics = [], joins.join_topics

    def spy_join_topics(*args, **kwargs):
        jobs.append(join_topics(*args, **kwargs))
        return jobs[-1]

    def generate_message(offset: int) -> dict:
        record = {
            "event_timestamp": 0,
            "user_id": rng.choice([1, 1, 1, 2]),
            "feature": 0.0,
        }
        timestamp = at(offset / 100 - (rng.uniform(0, 4) if offset % 20 == 0 else 0))
        return {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_timestamp": timestamp,
            "msg_value": write_framed_record(schema, 1, record),
        }

    monkeypatch.setattr(joins, "join_topics", spy_join_topics)
    tables = {
        name: list(map(generate_message, range(1200)))
        for name in ("table2_messages", "table1_messages")
    }
    data_dir = write_tables(tmp_path, data_root / "sf0.001", tables)
    stored_topics = (
        (pq.read_table(data_dir / f"{name}.parquet").to_pylist(), schema)
        for name in tables
    )
    expected = compute_expected_join_losses(*stored_topics, interval=6 * ONE_HOUR)
    assert all(dropped for _, _, _, dropped, *_ in expected)
    assert_rows_equal(join_streams_late_drop(spark, str(data_dir)), expected)
    assert (
        sum(
            state.numRowsUpdated
            for progress in jobs[0].queries[0].recentProgress
            for state in progress.stateOperators
        )
        < 1200
    )
