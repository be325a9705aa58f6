"""Snapshots of intermediate tables, and lookup joins that use their size to minimize shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.skew import salted_lookup_join
from tarnflow.storage import Snapshot, snapshot

BROADCAST_ENTRIES_SETTING = "spark.tarnflow.maxBroadcastEntries"

_DEFAULT_BROADCAST_ENTRIES = 500_000


def snapshot_with_metrics(
    df: DataFrame, entries: Column | None = None, **metrics: Column
) -> Snapshot:
    """Snapshot ``df`` and record its size as a number of entries of a few dozen bytes each.

    Each row counts as one entry unless ``entries`` gives a per-row count.
    """
    total = F.count("*") if entries is None else F.coalesce(F.sum(entries), F.lit(0))
    return snapshot(df, entries=total, **metrics)


def join_lookup(
    df: DataFrame, lookup: Snapshot, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a table from ``snapshot_with_metrics``: broadcast it if small, otherwise salt the join to handle skew."""
    if lookup.metrics["entries"] <= _get_broadcast_limit(df):
        return df.join(F.broadcast(lookup.rows), key, how)
    return salted_lookup_join(df, lookup.rows, key, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows, and add a broadcast hint if it is within the broadcast limit."""
    return F.broadcast(df) if df.count() <= _get_broadcast_limit(df) else df


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_ENTRIES_SETTING, str(_DEFAULT_BROADCAST_ENTRIES)
        )
    )


def anti_join(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in single-column ``excluded_keys``, preserving all columns."""
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return join_lookup(
        keyed, snapshot_with_metrics(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")


class Workspace:
    """A context manager that discards its intermediate tables on exit. Final results must be saved elsewhere."""

    def __init__(self) -> None:
        self._saved: list[Snapshot] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for table in self._saved:
            table.folder.discard()

    def save(
        self, df: DataFrame, entries: Column | None = None, **metrics: Column
    ) -> Snapshot:
        self._saved.append(snapshot_with_metrics(df, entries, **metrics))
        return self._saved[-1]
