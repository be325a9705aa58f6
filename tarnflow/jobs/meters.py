"""Meter pipeline: publish text files to a topic, archive to Parquet, and build keyed tables and running totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.dates import parse_iso_date
from tarnflow.functions.keys import decode_partition_value, encode_partition_value
from tarnflow.functions.numbers import finite_or_null
from tarnflow.lake import Lake
from tarnflow.operators.codec import encode_topic
from tarnflow.operators.joins import with_watermark
from tarnflow.operators.keyed import TableSpec, join_null_safe
from tarnflow.operators.transforms import take_rows
from tarnflow.session import get_shuffle_partitions
from tarnflow.sources.channels import Channel
from tarnflow.sources.meters import (
    ARCHIVE_SCHEMA,
    SUB_METERS,
    clean_readings,
    get_rejected_lines,
    parse_valid_lines,
    to_wire_records,
)
from tarnflow.sources.parquet import read_parquet
from tarnflow.storage import Location, materialize, generate_unique_name, write_once
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import (
    MicroBatch,
    Trigger,
    write_batches,
    write_console,
    write_keyed_stream,
    write_parquet_stream,
)
from tarnflow.tables.folders import BatchFolder, ParquetFolder, write_parquet
from tarnflow.tables.keyed import KeyedTable

# The trailing order_by columns only serve as deterministic tie-breakers.
READINGS_TABLE = TableSpec(
    keys="global_active_power",
    order_by=("global_reactive_power", *ARCHIVE_SCHEMA.names),
    partition_by="reading_date",
)


def publish_readings(lake: Lake, lines: DataFrame, target: Channel) -> DataFrame:
    """Publish valid meter file lines with null keys, and return the stored report of rejected lines.

    Use ``tarnflow.sources.delimited.read_lines`` to load ``lines`` from a folder of files.
    """
    rejects = BatchFolder(
        lake.rejects(f"{target.topic.name}-lines") / generate_unique_name()
    )
    rejects.append(get_rejected_lines(lines))
    target.topic.publish(encode_topic(parse_valid_lines(lines), target.format))
    return rejects.read()


def republish_archive(archive: DataFrame, target: Channel) -> None:
    """Replay archived readings in their wire format, preserving the original message timestamps."""
    target.topic.publish(
        encode_topic(to_wire_records(archive), target.format, time="kafka_timestamp")
    )


def preview_readings(
    lake: Lake,
    source: Channel,
    name: str = "preview",
    keep: bool = False,
    trigger: Trigger = 10,
) -> Job:
    """Print each micro-batch of cleaned readings to the console. With ``keep``, also store them all."""
    job = Job(lake, name, trigger)
    readings = clean_readings(job.follow(source))
    output = BatchFolder(lake.output(name), readings.schema) if keep else None
    return job.launch(
        write_console(readings, job.checkpoint, trigger, record=output), output
    )


def archive_readings(
    lake: Lake, source: Channel, name: str = "readings_archive", trigger: Trigger = 10
) -> Job:
    """Append cleaned readings, exactly once, to Parquet folders partitioned by ``reading_date``."""
    job = Job(lake, name, trigger)
    archive = ParquetFolder(lake.output(name), ARCHIVE_SCHEMA)
    readings = clean_readings(job.subscribe(source))
    query = write_parquet_stream(
        readings, archive.location, job.checkpoint, trigger, ["reading_date"]
    )
    return job.launch(query, archive)


def load_readings(
    lake: Lake, archive_path: str, table: str, database: str, limit: int | None = None
) -> KeyedTable:
    """Overwrite a keyed table with the archive, or with its first ``limit`` rows for a trial run."""
    readings = read_parquet(lake.spark, archive_path, ARCHIVE_SCHEMA)
    if limit is not None:
        readings = take_rows(readings, limit, order=ARCHIVE_SCHEMA.names)
    return lake.table(table, READINGS_TABLE, database, keep_rejects=True).overwrite(
        readings
    )


def compact_archive(
    archive: DataFrame, target: Location, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Deduplicate and compact the archive into the new folder ``target``, and return statistics per date.

    Each date gets about one file per ``rows_per_file`` rows, written in parallel. The source is not
    modified and the target is committed atomically, so an interrupted run loses no data.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} exists; compact into a new folder")
    date_column = "reading_date"
    row_hash = F.xxhash64(*archive.columns)
    num_files = F.floor(F.approx_count_distinct(row_hash) / rows_per_file) + 1
    date_stats = materialize(
        archive.groupBy(date_column).agg(
            F.count("*").alias("rows_before"), num_files.alias("files")
        )
    )
    repartitioned = (
        join_null_safe(archive.distinct(), date_stats, [date_column], "inner")
        .repartition(
            get_shuffle_partitions(target.spark), date_column, F.pmod(row_hash, "files")
        )
        .select(*archive.columns)
        .withColumn(date_column, encode_partition_value(F.col(date_column)))
    )
    write_once(
        target, lambda staging: write_parquet(repartitioned, staging, [date_column])
    )
    written_by_date = target.read_parquet(archive.schema).groupBy(
        decode_partition_value(F.col(date_column)).alias(date_column)
    )
    report = written_by_date.agg(
        F.count("*").alias("rows_after"),
        F.min("kafka_timestamp").alias("first_sent"),
        F.max("kafka_timestamp").alias("last_sent"),
        F.count_distinct("_metadata.file_name").alias("files_after"),
    )
    return join_null_safe(date_stats.drop("files"), report, [date_column], "inner")


def track_sliding_load(
    lake: Lake,
    source: Channel,
    table: str,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
    lateness: timedelta | None = None,
    trigger: Trigger = 10,
) -> Job:
    """Maintain power and voltage metrics over sliding windows of the message timestamp.

    The state has one small row per window, so by default there is no watermark and all late readings count.
    """
    job = Job(lake, table, trigger)
    readings = job.follow(source.only("Global_active_power", "Voltage"))
    if lateness:
        readings = with_watermark(readings, "kafka_timestamp", lateness)
    power = finite_or_null(F.col("Global_active_power"))
    metrics = readings.groupBy(
        F.window("kafka_timestamp", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("readings"),
        F.avg(power).alias("avg_active_power"),
        F.max(power).alias("max_active_power"),
        F.min(finite_or_null(F.col("Voltage"))).alias("min_voltage"),
    )
    window_metrics = metrics.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
    target = lake.buffered_table(
        table, TableSpec("window_start", "readings"), keep_newest=False
    )
    return job.launch(
        write_keyed_stream(
            window_metrics, target, job.checkpoint, trigger, mode="update"
        ),
        target,
    )


def maintain_daily_energy(
    lake: Lake,
    archive: DataFrame,
    source: Channel,
    table: str,
    database: str | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Backfill daily energy totals once from the archive, then update them with each micro-batch.

    The table is partitioned by day, so only affected days are rewritten. Replays are not double-counted.
    """
    job = Job(lake, table, trigger)
    totals = lake.table(
        table,
        TableSpec("reading_day", "readings", partition_by="reading_day"),
        database,
    )
    totals.merge(daily_energy(archive), _aggregate_daily_energy, write_id="archive")

    def merge_batch(batch: MicroBatch) -> None:
        totals.merge(daily_energy(batch.rows), _aggregate_daily_energy, batch.write_id)

    return job.launch(
        write_batches(
            clean_readings(job.follow(source)), merge_batch, job.checkpoint, trigger
        ),
        totals,
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Aggregate per-minute readings into daily energy totals, skipping invalid dates and non-finite values."""
    power = finite_or_null(F.col("global_active_power"))
    per_reading = readings.select(
        parse_iso_date(F.col("reading_date")).alias("reading_day"),
        F.lit(1).alias("readings"),
        (F.zeroifnull(power) / 60).alias("active_kwh"),
        (
            sum(F.zeroifnull(finite_or_null(F.col(name))) for name in SUB_METERS) / 1000
        ).alias("sub_metered_kwh"),
        power.alias("peak_kw"),
    )
    return _aggregate_daily_energy(per_reading.filter("reading_day IS NOT NULL"))


def _aggregate_daily_energy(parts: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("readings", "active_kwh", "sub_metered_kwh")
    ]
    return parts.groupBy("reading_day").agg(*sums, F.max("peak_kw").alias("peak_kw"))
