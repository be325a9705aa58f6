"""Alternative strategies for joining user events with user updates."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.analytics import audits
from tarnflow.jobs import enrichment, joined_tables, joins
from tarnflow.operators.codec import MESSAGE_ID_COLUMNS, MESSAGE_ORDER_COLUMNS
from tarnflow.operators.joins import (
    ONE_HOUR,
    RangeJoin,
    coalesce_key,
    join_stream_asof,
    join_streams_full,
)
from tarnflow.operators.keyed import TableSpec
from tarnflow.plans.dataset import Dataset
from tarnflow.plans.users.flows import USER_KEY, get_user_topics
from tarnflow.streaming.replay import Replay
from tarnflow.streaming.sinks import DrainTrigger

_TIMESTAMP_COLUMN = "kafka_timestamp"
_JOIN_OUTPUT_COLUMNS = (
    "table1_user_id",
    "table1_kafka_timestamp",
    "feature1",
    "table2_user_id",
    "table2_kafka_timestamp",
    "feature2",
)


def join_streams_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each streamed event to all earlier updates for the same user."""
    return _run_join_to_completion(
        Dataset(spark, data_dir), RangeJoin.ordered(USER_KEY, _TIMESTAMP_COLUMN)
    ).select(*_JOIN_OUTPUT_COLUMNS)


def join_streams_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed event to its user's updates, with a one-hour lookback to keep state bounded."""
    return _run_join_to_completion(
        Dataset(spark, data_dir),
        RangeJoin.ordered(USER_KEY, _TIMESTAMP_COLUMN, lookback=ONE_HOUR),
    ).select(*_JOIN_OUTPUT_COLUMNS)


def backfill_lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch equivalent of ``join_streams_lookback``, for backlogs too large for streaming state."""
    topics = get_user_topics(Dataset(spark, data_dir))
    events, updates = (
        channel.read().drop("kafka_key", "event_timestamp")
        for channel in topics.channels
    )
    return topics.project(
        RangeJoin.ordered(USER_KEY, _TIMESTAMP_COLUMN, lookback=ONE_HOUR).apply(
            events, updates
        )
    ).select(*_JOIN_OUTPUT_COLUMNS)


def join_streams_full_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the two streams by user, matching records within an hour of each other."""
    return _run_join_to_completion(
        Dataset(spark, data_dir),
        RangeJoin.full(USER_KEY, _TIMESTAMP_COLUMN, within=ONE_HOUR),
    ).selectExpr(
        "table1_event_timestamp AS event_timestamp1",
        "table2_event_timestamp AS event_timestamp2",
        "coalesce(table1_user_id, table2_user_id) AS user_id",
        "feature1",
        "feature2",
    )


def join_streams_late_drop(
    spark: SparkSession, data_dir: str, interval: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Replay both topics in arrival order through one ordered streaming join, and report watermark drops per user.

    Each ``interval`` of arrival time is a micro-batch, after which the watermark advances. A late record
    is dropped only if it lags earlier intervals by an hour or more, so shorter intervals drop more
    records. ``events_late`` counts all events over an hour behind their partition, regardless of the interval.
    """
    dataset = Dataset(spark, data_dir)
    recorded_inputs = joins.JoinInputs(
        *(channel.only(*USER_KEY) for channel in get_user_topics(dataset).channels)
    )
    replay, replay_inputs = _create_replay_inputs(dataset, recorded_inputs, interval)

    def count_matches_per_event(joined_df: DataFrame) -> DataFrame:
        event_keys = [
            F.col(f"table2_{name}").alias(name)
            for name in (*USER_KEY, *MESSAGE_ID_COLUMNS)
        ]
        return joined_df.groupBy(*event_keys).agg(
            F.count("table1_user_id").alias("pairs")
        )

    hot_left, hot_right = recorded_inputs.hot_keys(USER_KEY)
    join = replace(
        RangeJoin.ordered(USER_KEY, _TIMESTAMP_COLUMN),
        hot_left=hot_left,
        hot_right=hot_right,
    )
    job = joins.join_topics(
        dataset.lake,
        replay_inputs,
        join,
        "pairs",
        trigger=0,
        spread=1,
        summarise=count_matches_per_event,
        bundle=interval,
    )
    try:
        for _ in replay:
            job.catch_up()
        job.close().catch_up()
    finally:
        job.stop()
    return audits.audit_watermark_losses(
        recorded_inputs.events.read(),
        recorded_inputs.updates.read(),
        job.read(),
        USER_KEY,
        ONE_HOUR,
    )


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join all records of both topics by user (many-to-many)."""
    topics = get_user_topics(Dataset(spark, data_dir))
    # Keep partition and offset so that duplicates of a record can also be distributed across tasks.
    events, updates = (
        channel.read().drop("kafka_key", _TIMESTAMP_COLUMN)
        for channel in topics.channels
    )
    return join_streams_full(updates, events, USER_KEY).select(
        F.col("left.event_timestamp").alias("event_timestamp1"),
        F.col("right.event_timestamp").alias("event_timestamp2"),
        coalesce_key(*USER_KEY),
        "left.feature1",
        "right.feature2",
    )


def join_stream_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the event stream from a stored snapshot of each user's latest update."""
    dataset = Dataset(spark, data_dir)
    topics = get_user_topics(dataset)
    lookup_table = dataset.lake.table(
        "user_values", TableSpec(USER_KEY, MESSAGE_ORDER_COLUMNS), dataset.database
    )
    lookup_table.overwrite(topics.updates.read())

    def select_output_columns(joined_df: DataFrame) -> DataFrame:
        return topics.project(joined_df).selectExpr(
            *(f"table2_{name} AS {name}" for name in MESSAGE_ID_COLUMNS),
            *_JOIN_OUTPUT_COLUMNS,
        )

    job = enrichment.enrich_from_table(
        dataset.lake,
        topics.events,
        lookup_table.read(),
        USER_KEY,
        select_output_columns,
        "events",
        DrainTrigger.ONCE,
    )
    return job.wait().read()


def enrich_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its user's value as of the event time, and the age of that value."""
    topics = get_user_topics(Dataset(spark, data_dir))
    events, updates = (channel.read().drop("kafka_key") for channel in topics.channels)
    return join_stream_asof(
        events, updates, USER_KEY, ["event_timestamp", *MESSAGE_ORDER_COLUMNS]
    ).selectExpr(
        *(
            f"left.{name}"
            for name in (*MESSAGE_ID_COLUMNS, *USER_KEY, "event_timestamp", "feature2")
        ),
        "right.feature1",
        "try_subtract(left.event_timestamp, right.event_timestamp) AS age_ms",
    )


def compare_lookup_with_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per user, how often a snapshot lookup would leak a future value, and the ordered join's size."""
    topics = get_user_topics(Dataset(spark, data_dir))
    events, updates = (channel.only(*USER_KEY).read() for channel in topics.channels)
    return audits.compare_lookup_with_asof(events, updates, USER_KEY, _TIMESTAMP_COLUMN)


def ordered_join_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event, joined to the latest update at or before it."""
    dataset = Dataset(spark, data_dir)
    job = joined_tables.ordered_join_to_table(
        dataset.lake,
        get_user_topics(dataset),
        "pairs",
        dataset.database,
        trigger=DrainTrigger.ONCE,
    )
    return job.wait().read().select(*_JOIN_OUTPUT_COLUMNS)


def lookup_join_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event, joined to a fully loaded lookup table of updates."""
    dataset = Dataset(spark, data_dir)
    topics = get_user_topics(dataset)
    job = joined_tables.lookup_join_to_table(
        dataset.lake,
        topics,
        "user_values",
        "results",
        dataset.database,
        DrainTrigger.ONCE,
    )
    return job.wait().read().select(*_JOIN_OUTPUT_COLUMNS)


def lookup_join_live(
    spark: SparkSession, data_dir: str, interval: timedelta = timedelta(days=1)
) -> DataFrame:
    """Run both lookup queries while replaying the topics in arrival order, one ``interval`` at a time.

    Each user's latest event is deterministic. It is joined to the user's latest update in the lookup
    table at processing time, which can vary between runs.
    """
    dataset = Dataset(spark, data_dir)
    replay, replay_inputs = _create_replay_inputs(
        dataset, get_user_topics(dataset), interval
    )
    job = joined_tables.lookup_join_to_table(
        dataset.lake,
        replay_inputs,
        "user_values",
        "results",
        dataset.database,
        trigger=0,
    )
    try:
        for _ in replay:
            job.catch_up()
    finally:
        job.stop()
    return job.read().select(*_JOIN_OUTPUT_COLUMNS)


def full_join_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user in either topic, with each topic's latest record by event time."""
    dataset = Dataset(spark, data_dir)
    job = joined_tables.full_join_to_table(
        dataset.lake, get_user_topics(dataset), "users", trigger=DrainTrigger.ONCE
    )
    return (
        job.wait()
        .read()
        .select(
            "event_timestamp1", "event_timestamp2", *USER_KEY, "feature1", "feature2"
        )
    )


def _run_join_to_completion(dataset: Dataset, join: RangeJoin) -> DataFrame:
    return (
        joins.join_topics(
            dataset.lake,
            get_user_topics(dataset),
            join,
            "pairs",
            trigger=DrainTrigger.FINAL,
        )
        .wait()
        .read()
    )


def _create_replay_inputs(
    dataset: Dataset, recorded_inputs: joins.JoinInputs, interval: timedelta
) -> tuple[Replay, joins.JoinInputs]:
    replay = Replay(
        dataset.lake, [recorded_inputs.events, recorded_inputs.updates], interval
    )
    events, updates = replay.channels
    return replay, replace(recorded_inputs, events=events, updates=updates)
