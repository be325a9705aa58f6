"""Publishing, decoding, archiving and loading meter readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.jobs import meters
from tarnflow.jobs.topics import recover_old_versions
from tarnflow.operators.codec import (
    MESSAGE_ORDER_COLUMNS,
    decode_avro_topic,
    with_envelope,
)
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.meters import MEASURES, get_rejected_lines
from tarnflow.streaming.sinks import DrainTrigger

TOPIC = "power-consumption"
TRIAL_ROWS = 20


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid meter CSV lines as framed Avro and return the topic's messages."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_channel(TOPIC)
    meters.publish_readings(dataset.lake, dataset.table("meter_csv_lines"), target)
    return target.topic.read().selectExpr("key AS msg_key", "hex(value) AS value_hex")


def reject_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter CSV lines that fail validation, with their location and rejection reason."""
    return get_rejected_lines(Dataset(spark, data_dir).table("meter_csv_lines"))


def decode_avro_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every meter message with the latest schema, with one column per branch of the intensity union."""
    source = Dataset(spark, data_dir).channel(TOPIC)
    decoded = decode_avro_topic(source.topic.read(), source.format.schema)
    intensity = F.col("Global_intensity")
    branches = [
        intensity["member0"].alias("intensity_double"),
        intensity["member1"].alias("intensity_int"),
    ]
    records = with_envelope(decoded, "payload IS NOT NULL AS is_readable", "payload.*")
    return records.select(
        *MESSAGE_ORDER_COLUMNS, "is_readable", *_get_wire_columns(branches)
    )


def decode_by_writer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode meter messages of all schema versions, each with the writer schema identified in its frame."""
    dataset = Dataset(spark, data_dir)
    records = recover_old_versions(
        dataset.lake, dataset.topic(TOPIC), dataset.registry, "recovered_readings"
    )
    intensity = (
        F.coalesce("Global_intensity.*").cast("double").alias("global_intensity")
    )
    return records.select(
        *MESSAGE_ORDER_COLUMNS, "version_no", *_get_wire_columns([intensity])
    )


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the cleaned readings on the console and return all rows sent to that sink."""
    dataset = Dataset(spark, data_dir)
    return (
        meters.preview_readings(
            dataset.lake, dataset.channel(TOPIC), keep=True, trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cleaned readings into an archive partitioned by date, and read it back."""
    dataset = Dataset(spark, data_dir)
    return (
        meters.archive_readings(
            dataset.lake, dataset.channel(TOPIC), trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a keyed catalog table from the archive, keeping one row per date and active power."""
    dataset = Dataset(spark, data_dir)
    return _load_readings_table(dataset, dataset.location("meter_archive").path)


def load_readings_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load as ``load_readings`` on the archive's first twenty rows, selected deterministically."""
    dataset = Dataset(spark, data_dir)
    return _load_readings_table(
        dataset, dataset.location("meter_archive").path, TRIAL_ROWS
    )


def csv_to_keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV lines through the Avro topic and the archive to the keyed table."""
    dataset = Dataset(spark, data_dir)
    channel = dataset.new_channel(TOPIC)
    meters.publish_readings(dataset.lake, dataset.table("meter_csv_lines"), channel)
    archive = (
        meters.archive_readings(dataset.lake, channel, trigger=DrainTrigger.ONCE)
        .wait()
        .output
    )
    return _load_readings_table(dataset, archive.location.path).drop("kafka_timestamp")


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the archive into a few files per date, and return a per-date summary."""
    dataset = Dataset(spark, data_dir)
    return meters.compact_archive(
        dataset.table("meter_archive"), dataset.lake.output("compacted_archive")
    )


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new Avro topic and return the topic's messages."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_channel(TOPIC)
    meters.republish_archive(dataset.table("meter_archive"), target)
    return target.topic.read().selectExpr(
        "timestamp AS kafka_timestamp", "hex(value) AS value_hex"
    )


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power and voltage over 15-minute windows that slide every 5 minutes."""
    dataset = Dataset(spark, data_dir)
    return (
        meters.track_sliding_load(
            dataset.lake,
            dataset.channel(TOPIC),
            "sliding_load",
            trigger=DrainTrigger.ONCE,
        )
        .wait()
        .read()
    )


def maintain_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap daily energy totals from the archive and update them incrementally from the topic."""
    dataset = Dataset(spark, data_dir)
    archive = dataset.table("meter_archive")
    source = dataset.channel(TOPIC)
    return (
        meters.maintain_daily_energy(
            dataset.lake, archive, source, "daily_energy", trigger=DrainTrigger.ONCE
        )
        .wait()
        .read()
    )


def _load_readings_table(
    dataset: Dataset, archive_path: str, limit: int | None = None
) -> DataFrame:
    return meters.load_readings(
        dataset.lake, archive_path, "power_consumption", dataset.database, limit
    ).read()


def _get_wire_columns(intensity_columns: list[Column]) -> list[Column]:
    """Return a wire record's fields in file order, with ``intensity_columns`` in place of the intensity union."""
    columns = [F.col("Date").alias("date_text"), F.col("Time").alias("time_text")]
    for name in MEASURES:
        columns += (
            intensity_columns
            if name == "Global_intensity"
            else [F.col(name).alias(name.lower())]
        )
    return columns
