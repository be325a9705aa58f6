"""Spark session helpers, and tuning defaults that never override deployment settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def build_session(
    app_name: str = "tarnflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
    return builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, copying the config of ``spark`` and applying ``overrides``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: close to the input file size, but greatly inflated by joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_bytes(df: DataFrame) -> int | None:
    """Return the total source size of ``df``, unaffected by joins, or ``None`` if any source's size is unknown."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


@contextmanager
def tuned(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set.

    Use this only for performance settings: another thread may exit its block first and unset a
    shared default.
    """
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
