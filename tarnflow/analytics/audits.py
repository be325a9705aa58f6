"""Data quality audits for topics, tables and joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.frames import frame_fault, frame_schema_id
from tarnflow.operators.codec import MESSAGE_ID_COLUMNS, MESSAGE_ORDER_COLUMNS
from tarnflow.operators.joins import join_stream_static, microseconds
from tarnflow.operators.ordered import last_before, max_before, sum_before, with_running
from tarnflow.operators.transforms import union_all
from tarnflow.sources.channels import Channel
from tarnflow.sources.registry import get_value_subject
from tarnflow.storage import materialize


def audit_frames(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Validate raw Avro messages against the schema registry table and count them by topic, status and schema id.

    Decoding with the latest schema is only guaranteed to be correct for the ``current`` status.
    """
    frame_cols = [
        frame_fault(F.col("value")).alias("fault"),
        frame_schema_id(F.col("value")).alias("schema_id"),
    ]
    frame_stats_df = messages.groupBy("topic", *frame_cols).agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    is_old = F.col("version_no") < F.max("version_no").over(
        Window.partitionBy("subject")
    )
    schemas_df = schema_versions.select("schema_id", "subject", is_old.alias("is_old"))
    schema_status = (
        F.when(F.isnull("subject"), "unknown_schema")
        .when(
            F.col("subject") != F.format_string(get_value_subject("%s"), "topic"),
            "foreign_schema",
        )
        .when(F.col("is_old"), "old_version")
        .otherwise("current")
    )
    status = F.coalesce("fault", schema_status).alias("status")
    joined_df = frame_stats_df.join(schemas_df, "schema_id", "left")
    return joined_df.select(
        "topic", status, "schema_id", "messages", "first_seen", "last_seen"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report size, offset gaps and out-of-order timestamps for each raw topic partition.

    ``backward_steps`` counts messages with an earlier timestamp than the previous message in offset order.
    """
    metadata_df = messages.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        "offset",
        "timestamp",
        F.isnull("key").alias("has_no_key"),
        F.length("value").alias("size"),
    )
    partition_cols = ["topic", "kafka_partition"]
    lagged_df = with_running(
        metadata_df,
        partition_cols,
        ["offset"],
        previous=last_before(F.col("timestamp")),
    )
    return lagged_df.groupBy(*partition_cols).agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") - F.count("*") + 1).alias("missing_offsets"),
        F.count_if(F.isnull("size")).alias("tombstones"),
        F.count_if("has_no_key").alias("null_keys"),
        F.sum(F.zeroifnull("size")).alias("value_bytes"),
        F.count_if(F.col("timestamp") < F.col("previous")).alias("backward_steps"),
    )


def profile_lateness(
    messages: DataFrame, watermark_delays: Sequence[timedelta]
) -> DataFrame:
    """Count late messages for each topic and candidate watermark delay.

    A message is late if it lags its partition's running maximum timestamp by more than the delay.
    Use this to see what a watermark could drop before a job depends on it.
    """
    timestamps_df = messages.select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("sent")
    )
    max_ts_df = with_running(
        timestamps_df,
        ["topic", "partition"],
        ["offset"],
        high_mark=max_before(F.col("sent")),
    )
    late_counts = [
        F.struct(
            F.lit(int(delay.total_seconds())).cast("long").alias("allowance_seconds"),
            F.count_if(F.col("high_mark") - F.col("sent") > microseconds(delay)).alias(
                "late"
            ),
        )
        for delay in watermark_delays
    ]
    stats_df = max_ts_df.groupBy("topic").agg(
        F.count("*").alias("messages"), F.array(*late_counts).alias("outcomes")
    )
    return stats_df.select("topic", F.inline("outcomes"), "messages").withColumn(
        "late_share", F.expr("late / messages")
    )


def reconcile_ingest(
    source: Channel, target: DataFrame, rejects: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Reconcile a topic's messages with its upsert target and rejected records, per partition.

    A message is ``stored``, ``superseded`` by a later stored message with the same key, or ``rejected``.
    All others are ``missing``: either not yet ingested or lost during ingestion.
    """
    position = F.struct(*MESSAGE_ORDER_COLUMNS)
    source_df = source.only(*key_cols).read().select(*key_cols, position.alias("place"))
    joined_df = join_stream_static(
        source_df,
        target.select(*key_cols, position.alias("place")),
        key_cols,
        source.hot_keys(key_cols),
    )
    flags_df = union_all(
        [
            source.topic.read().selectExpr(
                "partition AS kafka_partition", "true AS messages"
            ),
            joined_df.selectExpr(
                "left.place.kafka_partition",
                "left.place = right.place AS stored",
                "left.place < right.place AS superseded",
            ),
            rejects.selectExpr("kafka_partition", "true AS rejected"),
        ]
    )
    counts_df = flags_df.groupBy("kafka_partition").agg(
        *(F.count_if(name).alias(name) for name in flags_df.columns[1:])
    )
    return counts_df.withColumn(
        "missing", F.expr("messages - stored - superseded - rejected")
    )


def audit_duplicate_keys(
    df: DataFrame, key_col: str, partition_col: str, time_col: str
) -> DataFrame:
    """Report keys that occur more than once in a table.

    ``problem`` is ``repeated`` for duplicates within a partition, ``moved`` across partitions, or ``both``.
    Aggregation runs in stages so that no single task receives all rows of a hot key.
    """
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    partition_stats_df = row_counts_df.groupBy(key_col, partition_col).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.max(time_col).alias(time_col),
    )
    key_stats_df = partition_stats_df.groupBy(key_col).agg(
        F.sum("copies").alias("copies"),
        F.sum("variants").alias("distinct_rows"),
        F.count("*").alias("partitions"),
        F.max(F.struct(time_col, partition_col)).alias("newest"),
    )
    problem = F.when(F.col("partitions") == 1, "repeated").when(
        F.col("partitions") == F.col("copies"), "moved"
    )
    return key_stats_df.filter("copies > 1").select(
        *key_stats_df.columns[:-1],
        problem.otherwise("both").alias("problem"),
        F.col("newest")[partition_col].alias(f"newest_{partition_col}"),
        F.col("newest")[time_col].alias("newest_timestamp"),
    )


def compare_lookup_with_asof(
    events: DataFrame, updates: DataFrame, join_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compare snapshot lookup and as-of join results per key, without running either join.

    An event counts as ``no_value`` if its key has no updates, ``agree`` if all updates are at or before
    the event, ``lookup_only`` if all are later, and ``lookup_newer`` otherwise. ``ordered_join_rows``
    is the row count of the ordered join.
    """
    union_df = union_all(
        [
            events.withColumn("event", F.lit(True)),
            updates.withColumn("update", F.lit(True)),
        ]
    )
    count_exprs = [F.count("event").alias("events"), F.count("update").alias("updates")]
    time_counts_df = materialize(
        union_df.groupBy(*join_keys, time_col).agg(*count_exprs)
    )
    cumulative_df = with_running(
        time_counts_df, join_keys, [time_col], before=sum_before(F.col("updates"))
    )
    updates_seen = F.col("before") + F.col("updates")
    intervals_df = cumulative_df.groupBy(*join_keys, updates_seen.alias("earlier")).agg(
        F.sum("events").alias("events")
    )
    totals_df = intervals_df.groupBy(*join_keys).agg(
        F.sum("events").alias("events"),
        (F.max("earlier") > 0).alias("has_updates"),
        F.sum(F.when(F.col("earlier") == 0, F.col("events")).otherwise(0)).alias(
            "before_first"
        ),
        F.max_by("events", "earlier").alias("after_last"),
        F.sum(F.col("events") * F.greatest("earlier", F.lit(1))).alias(
            "ordered_join_rows"
        ),
    )
    return totals_df.filter("events > 0").selectExpr(
        *join_keys,
        "events",
        "if(has_updates, 0, events) AS no_value",
        "if(has_updates, after_last, 0) AS agree",
        "if(has_updates, before_first, 0) AS lookup_only",
        "if(has_updates, events - before_first - after_last, 0) AS lookup_newer",
        "ordered_join_rows",
    )


def audit_watermark_losses(
    events: DataFrame,
    updates: DataFrame,
    join_output: DataFrame,
    join_keys: Sequence[str],
    watermark_delay: timedelta,
) -> DataFrame:
    """Count the events and pairs a watermarked ordered join dropped per key, relative to a lossless run.

    ``join_output`` holds the join keys, message position and number of ``pairs`` for each event in each
    micro-batch. A pair is lost if either its event or its update was dropped. An event is late if it
    lags a preceding event in its partition by more than ``watermark_delay``.
    """
    positions_df = materialize(events.select(*join_keys, *MESSAGE_ORDER_COLUMNS))
    expected_df = compare_lookup_with_asof(
        positions_df, updates, join_keys, "kafka_timestamp"
    ).selectExpr(
        *join_keys,
        "events",
        "ordered_join_rows - no_value - lookup_only AS pairs_possible",
    )
    event_micros = F.unix_micros("kafka_timestamp")
    max_ts_df = with_running(
        positions_df,
        ["kafka_partition"],
        ["kafka_offset"],
        high_mark=max_before(event_micros),
    )
    is_late = F.col("high_mark") - event_micros > microseconds(watermark_delay)
    late_counts_df = max_ts_df.groupBy(*join_keys).agg(
        F.count_if(is_late).alias("events_late")
    )
    actual_df = join_output.groupBy(*join_keys).agg(
        F.count_distinct(*MESSAGE_ID_COLUMNS).alias("events_joined"),
        F.sum("pairs").alias("pairs_joined"),
    )
    comparison_df = expected_df.join(late_counts_df, list(join_keys)).join(
        actual_df, list(join_keys), "left"
    )
    return comparison_df.fillna(0, ["events_joined", "pairs_joined"]).selectExpr(
        *join_keys,
        "events",
        "events_late",
        "events - events_joined AS events_dropped",
        "pairs_possible",
        "pairs_joined",
        "pairs_possible - pairs_joined AS pairs_lost",
    )
