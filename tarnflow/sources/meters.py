"""Parsing and conversion of household meter readings: file lines, wire records and archive rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarnflow.functions.dates import (
    SECONDS_PER_DAY,
    format_day_month_year,
    normalize_date,
    parse_day_month_year,
    parse_iso_date,
    second_of_day,
)
from tarnflow.operators.codec import drop_envelope
from tarnflow.operators.transforms import (
    drop_invalid_rows,
    evaluate_once,
    get_invalid_rows,
)
from tarnflow.sources.delimited import split_into_columns

# Measure columns, in the order they appear after Date and Time in a file.
MEASURES = (
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
)
FILE_COLUMNS = ("Date", "Time", *MEASURES)
SUB_METERS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")

ARCHIVE_SCHEMA = StructType(
    [
        StructField("kafka_timestamp", TimestampType()),
        StructField("reading_date", StringType()),
        StructField("reading_time", StringType()),
        *(StructField(name.lower(), DoubleType()) for name in MEASURES),
    ]
)

_MEASURE_TYPES = dict.fromkeys(MEASURES, "double")


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with seven numeric measures into wire records. Date and Time are not validated."""
    return drop_invalid_rows(split_into_columns(lines, FILE_COLUMNS), _MEASURE_TYPES)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the location and text of each rejected line, with a ``reason`` and the first invalid ``field_no``."""
    parsed_df = split_into_columns(lines, FILE_COLUMNS).withColumn(
        "is_short", F.isnull(FILE_COLUMNS[-1])
    )
    invalid_field_no = F.array_position(
        F.lit(list(FILE_COLUMNS)), F.col("invalid_column")
    ).cast("int")
    return get_invalid_rows(parsed_df, _MEASURE_TYPES).select(
        *lines.columns,
        F.when(F.col("is_short"), "too_few_fields")
        .otherwise("not_a_number")
        .alias("reason"),
        F.when(~F.col("is_short"), invalid_field_no).alias("field_no"),
    )


def parse_timestamped_readings(lines: DataFrame) -> DataFrame:
    """Parse lines with a valid date, a valid time and seven numeric measures, adding the Unix time as ``second``."""
    day_start_seconds = (
        F.unix_date(parse_day_month_year(F.col("Date"))).cast("long") * SECONDS_PER_DAY
    )
    timestamped_df = evaluate_once(
        parse_valid_lines(lines),
        "second",
        day_start_seconds + second_of_day(F.col("Time")),
    ).dropna(subset="second")
    return timestamped_df.select(
        "file_id",
        "line_no",
        "second",
        *(F.col(name).alias(name.lower()) for name in MEASURES),
    )


def clean_readings(records: DataFrame) -> DataFrame:
    """Convert decoded wire records to archive rows, with an ISO date (null if invalid) and the intensity as a double."""
    measure_columns = {name: F.col(name) for name in MEASURES}
    if isinstance(records.schema["Global_intensity"].dataType, StructType):
        measure_columns["Global_intensity"] = F.coalesce("Global_intensity.*")
    return drop_envelope(records).select(
        "kafka_timestamp",
        normalize_date(F.col("Date")).alias("reading_date"),
        F.col("Time").alias("reading_time"),
        *(
            column.cast("double").alias(name.lower())
            for name, column in measure_columns.items()
        ),
    )


def to_wire_records(archive_df: DataFrame) -> DataFrame:
    """Convert archive rows back to wire records, keeping ``kafka_timestamp``."""
    return archive_df.withColumn("_day", parse_iso_date(F.col("reading_date"))).select(
        "kafka_timestamp",
        format_day_month_year(F.col("_day")).alias("Date"),
        F.col("reading_time").alias("Time"),
        *(F.col(name.lower()).alias(name) for name in MEASURES),
    )
