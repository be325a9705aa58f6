"""Reports on household power consumption."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.functions.dates import parse_iso_date, second_of_day, utc_day
from tarnflow.functions.numbers import finite_or_null
from tarnflow.operators.intervals import find_gaps, with_trailing_windows
from tarnflow.operators.keyed import join_null_safe, latest_by_key
from tarnflow.operators.ordered import sum_before, with_running
from tarnflow.sources.meters import SUB_METERS
from tarnflow.storage import materialize

QUARTER_HOUR_SECONDS = 900

_MIN_WINDOW_READINGS = 10
_PEAK_TOLERANCE_KW = 1e-6


def deduplicate_readings(readings: DataFrame, *measure_cols: str) -> DataFrame:
    """Keep the last reading per file and second, since later lines correct earlier ones."""
    lines_df = readings.select("file_id", "second", "line_no", *measure_cols)
    return latest_by_key(lines_df, ["file_id", "second"], ["line_no"]).drop("line_no")


def load_profile(archive: DataFrame) -> DataFrame:
    """Compute mean and median power by weekday and hour, with weekday subtotals and a grand total.

    The median is exact: it is computed from cumulative counts over each group's distinct values.
    """
    power = finite_or_null(F.col("global_active_power"))
    group_cols = ["weekday_no", "hour_no"]
    readings_df = archive.select(
        (F.weekday(parse_iso_date(F.col("reading_date"))) + 1).alias("weekday_no"),
        F.floor(second_of_day(F.col("reading_time")) / 3600)
        .cast("int")
        .alias("hour_no"),
        power.alias("kw"),
        (
            power * 1000 / 60 - sum(finite_or_null(F.col(name)) for name in SUB_METERS)
        ).alias("unmetered"),
    )
    hourly_counts_df = (
        readings_df.dropna(subset=[*group_cols, "kw"])
        .groupBy(*group_cols, "kw")
        .agg(
            F.count("*").alias("rows"),
            F.sum("unmetered").alias("unmetered"),
            F.count("unmetered").alias("metered"),
        )
    )
    rollup = hourly_counts_df.groupingSets(
        [[*group_cols[:depth], "kw"] for depth in range(3)], *group_cols, "kw"
    )
    histogram_df = materialize(
        rollup.agg(
            *(F.sum(name).alias(name) for name in ("rows", "unmetered", "metered"))
        )
    )
    totals_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("readings"),
        (F.sum(F.col("kw") * F.col("rows")) / F.sum("rows")).alias("avg_kw"),
        F.try_divide(F.sum("unmetered"), F.sum("metered")).alias("avg_unmetered_wh"),
    )
    cumulative_df = with_running(
        histogram_df, group_cols, ["kw"], below=sum_before(F.col("rows"))
    )
    # Safe to broadcast: the totals have at most 7 * 24 + 7 + 1 rows.
    joined_df = join_null_safe(
        cumulative_df, F.broadcast(totals_df), group_cols, "inner"
    )
    middle_values_df = joined_df.filter(
        "readings BETWEEN 2 * below AND 2 * (below + rows)"
    )
    medians_df = middle_values_df.groupBy(*totals_df.columns).agg(
        F.avg("kw").alias("median_kw")
    )
    return medians_df.select(
        *group_cols, "readings", "avg_kw", "median_kw", "avg_unmetered_wh"
    )


def find_meter_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps longer than one minute between valid readings in each file."""
    timestamps_df = readings.select(
        "file_id", F.timestamp_seconds("second").alias("reading_at")
    )
    gaps_df = find_gaps(timestamps_df, ["file_id"], "reading_at", timedelta(minutes=1))
    return gaps_df.withColumnRenamed("missing_steps", "missing_minutes")


def peak_demand(readings: DataFrame) -> DataFrame:
    """Return the peak 15-minute rolling mean power per file and day, and the end time of the first peak window.

    Windows with fewer than ten readings are ignored. A file has at most 86,400 windows per day.
    """

    def build_demand_cols(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rangeBetween(1 - QUARTER_HOUR_SECONDS, 0)
        return {
            "held": F.count("*").over(rolling_window),
            "demand": F.avg("global_active_power").over(rolling_window),
        }

    demand_df = with_trailing_windows(
        deduplicate_readings(readings, "global_active_power"),
        ["file_id"],
        "second",
        QUARTER_HOUR_SECONDS,
        build_demand_cols,
    )
    group_cols = ["file_id", "reading_day"]
    valid_df = demand_df.filter(F.col("held") >= _MIN_WINDOW_READINGS).withColumn(
        "reading_day", utc_day(F.col("second"))
    )
    shortfall_df = valid_df.withColumn(
        "shortfall",
        F.max("demand").over(Window.partitionBy(*group_cols)) - F.col("demand"),
    )
    return shortfall_df.groupBy(*group_cols).agg(
        F.count("*").alias("windows"),
        F.max("demand").alias("peak_kw"),
        F.timestamp_seconds(
            F.min(F.when(F.col("shortfall") <= _PEAK_TOLERANCE_KW, F.col("second")))
        ).alias("peak_end"),
    )
