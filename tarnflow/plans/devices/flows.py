"""Pipelines that land nested device reports and upsert them with schema evolution."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.jobs.ingest import ingest_topic, land_payloads
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.topics import MESSAGE_SCHEMA
from tarnflow.streaming.sinks import DrainTrigger

# When the ingest job restarts and switches from schema version 1 to version 2.
RESTART_TIME = datetime(2024, 5, 5, tzinfo=timezone.utc)


def land_nested_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each report using its writer schema, then return one row per channel, or a single row if it has none."""
    dataset = Dataset(spark, data_dir, registry="device_schemas")
    reports = (
        land_payloads(
            dataset.lake,
            dataset.topic("devices"),
            dataset.registry,
            "reports",
            DrainTrigger.ONCE,
        )
        .wait()
        .read()
    )
    labels_expr = "transform(array_sort(map_entries(labels)), label -> concat(label.key, '=', label.value))"
    exploded = reports.selectExpr(
        "device_id",
        "battery_pct",
        "state",
        "site.site_name",
        "site.mount.floor_no",
        f"array_join({labels_expr}, ';') AS label_text",
        "posexplode_outer(channels) AS (channel_no, channel)",
    )
    return exploded.selectExpr(
        "* EXCEPT (channel)",
        "channel.channel_name",
        "cast(array_size(channel.samples) AS long) AS sample_count",
        "aggregate(channel.samples, 0L, (total, sample) -> total + coalesce(sample, 0)) AS energy_wh",
    )


def upsert_new_schema_version(
    spark: SparkSession, data_dir: str, restart: datetime = RESTART_TIME
) -> DataFrame:
    """Upsert the latest report per device and district, with a schema that adds a field when the job restarts.

    Messages that arrived before ``restart`` are published first, followed by the rest. Rows written by the
    first run are retained, with null in the new column.
    """
    dataset = Dataset(spark, data_dir, registry="device_schemas")
    versions = {
        version.version_no: version for version in dataset.registry.history("devices")
    }
    raw_df = spark.read.schema(f"{MESSAGE_SCHEMA}, arrived_at timestamp").parquet(
        dataset.topic("devices").location.path
    )
    messages = raw_df.toDF(*(name.removeprefix("msg_") for name in raw_df.columns))
    topic = dataset.lake.topic("devices")
    is_before_restart = F.col("arrived_at") < restart
    for version_no, arrival_filter in ((1, is_before_restart), (2, ~is_before_restart)):
        topic.mirror(messages.filter(arrival_filter))
        job = ingest_topic(
            dataset.lake,
            topic,
            table="devices",
            keys="device_id",
            order_by="kafka_timestamp",
            schema=versions[version_no].schema_text,
            fmt="avro",
            partition_by="district",
            database=dataset.database,
            trigger=DrainTrigger.ONCE,
        ).wait()
    return job.read().drop("kafka_key")
