"""Reports and models over the meter files and the readings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnflow.analytics import meters, models, sketches
from tarnflow.plans.dataset import Dataset
from tarnflow.sources.meters import parse_timestamped_readings


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical power consumption by weekday and hour, with subtotals."""
    return meters.load_profile(_read_archive(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of active power and voltage."""
    return sketches.percentiles(
        _read_archive(spark, data_dir),
        ["reading_date"],
        ["global_active_power", "voltage"],
    )


def cluster_load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into six typical load states, such as idle, heating or cooking."""
    return models.cluster_states(_read_archive(spark, data_dir))


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals for which a household's file has no valid readings."""
    return meters.find_meter_gaps(_load_csv_readings(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak 15-minute average power per household and day."""
    return meters.peak_demand(_load_csv_readings(spark, data_dir))


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute forecasts for the end of each file, alongside the actual values."""
    return models.forecast_load(_load_csv_readings(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("meter_archive")


def _load_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timestamped_readings(Dataset(spark, data_dir).table("meter_csv_lines"))
