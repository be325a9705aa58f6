"""Skew-resistant running aggregates over each key's rows.

A standard window sorts all rows of a key in one task. Here, a hot key is range-partitioned into
slices at sampled split points. Each slice is windowed independently, and values are carried across
slices through a table with one row per slice. Inputs without hot keys use a standard window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.operators.keyed import join_null_safe
from tarnflow.operators.skew import (
    is_too_small_to_cut,
    estimate_split_count,
    sample_for_planning,
    get_hot_key_threshold,
)

_SAMPLES_PER_SLICE = 16
_NUMERIC_CONVERTERS = {"timestamp": F.unix_micros, "date": F.unix_date}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that can be computed slice by slice.

    ``scan`` evaluates it over a window, ``total`` aggregates a whole slice, and ``merge`` combines a
    slice's local result with the value carried over from other slices.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value`` in the key's preceding rows."""
    return RunningAggregate(
        value,
        scan=lambda v, window: F.last(v, ignorenulls=True).over(
            _with_preceding_frame(window)
        ),
        total=lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        merge=F.coalesce,
    )


def next_after(value: Column) -> RunningAggregate:
    """Build an aggregate for ``value`` in the key's next row. ``value`` must not be null."""
    return RunningAggregate(
        value,
        scan=lambda v, window: F.lead(v).over(window),
        total=F.min_by,
        merge=F.coalesce,
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over the key's preceding rows."""
    return RunningAggregate(
        value,
        scan=lambda v, window: F.max(v).over(_with_preceding_frame(window)),
        total=lambda v, order: F.max(v),
        merge=F.greatest,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over the key's preceding rows, 0 if there are none."""
    return RunningAggregate(
        value,
        scan=lambda v, window: F.coalesce(
            F.sum(v).over(_with_preceding_frame(window)), F.lit(0)
        ),
        total=lambda v, order: F.sum(v),
        merge=lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def _with_preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class KeyOrder:
    """A per-key sort order and the split points (``cuts``) for hot keys.

    A split point is a key hash followed by values of the ordering columns. Split points do not affect
    the result, so those sampled from one DataFrame can be reused for DataFrames derived from it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> KeyOrder:
        """Choose split points from a sample, collecting at most ``_SAMPLES_PER_SLICE`` points per possible slice."""
        if is_too_small_to_cut(df):
            return cls(keys, order)
        spark = df.sparkSession
        num_buckets = _SAMPLES_PER_SLICE * estimate_split_count(
            spark, sampled_rows=2**62
        )
        points = (
            sample_for_planning(df)
            .dropna(subset=list(order))
            .select(cls(keys, order)._point(df))
        )
        samples = (
            points.groupBy(F.pmod(F.xxhash64("_point"), F.lit(num_buckets)))
            .agg(
                F.min_by("_point", F.hash("_point")).alias("point"),
                F.count("*").alias("rows"),
            )
            .collect()
        )
        sorted_points = sorted(tuple(sample.point) for sample in samples)
        num_slices = estimate_split_count(spark, sum(sample.rows for sample in samples))
        splits = [
            sorted_points[len(sorted_points) * i // num_slices]
            for i in range(1, num_slices)
        ]
        splits_per_key = Counter(split[0] for split in splits)
        hot_key_threshold = get_hot_key_threshold(spark, num_slices)
        return cls(
            keys,
            order,
            [split for split in splits if splits_per_key[split[0]] > hot_key_threshold],
        )

    def with_running(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        if not self.cuts:
            return self._scanned(df, self.keys, columns)
        sliced = self._with_slice(df)
        slice_keys = [*self.keys, "_slice"]
        order = F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        slice_totals = (
            sliced.filter(self._is_cut)
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.total(agg.value, order).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carryover = slice_totals.select(
            *slice_keys,
            *(
                agg.scan(F.col(name), cross_slice_window).alias(f"_carried_{name}")
                for name, agg in columns.items()
            ),
        )
        # Safe to broadcast: there are fewer than two carryover rows per split point, and the split count is capped.
        joined = join_null_safe(
            self._scanned(sliced, slice_keys, columns),
            F.broadcast(carryover),
            slice_keys,
            "left",
        )
        merged_cols = [
            agg.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, agg in columns.items()
        ]
        return joined.select(*df.columns, *merged_cols)

    @property
    def _is_cut(self) -> Column:
        return F.xxhash64(*self.keys).isin(*{split[0] for split in self.cuts})

    def _scanned(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {name: agg.scan(agg.value, window) for name, agg in columns.items()}
        )

    def _point(self, df: DataFrame) -> Column:
        dtypes = dict(df.dtypes)
        parts = [
            F.xxhash64(*self.keys),
            *(
                _NUMERIC_CONVERTERS.get(dtypes[name], F.col)(name)
                for name in self.order
            ),
        ]
        return F.struct(
            *(part.alias(f"part{i}") for i, part in enumerate(parts))
        ).alias("_point")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before each hot-key row, using an unrolled binary search."""
        point_type = df.select(self._point(df)).schema[0].dataType
        point = F.when(self._is_cut, self._point(df).cast(point_type.simpleString()))
        sliced = df.withColumns({"_point": point, "_slice": F.lit(0)})
        splits_json = json.dumps(
            [dict(zip(point_type.names, split)) for split in self.cuts], default=str
        )
        splits = F.sort_array(
            F.from_json(F.lit(splits_json), f"array<{point_type.simpleString()}>")
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate_slice = F.col("_slice") + 2**bit
            is_at_or_after_split = F.get(splits, candidate_slice - 1) <= F.col("_point")
            sliced = sliced.withColumn(
                "_slice",
                F.when(is_at_or_after_split, candidate_slice).otherwise(
                    F.col("_slice")
                ),
            )
        return sliced.drop("_point")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows sorted by ``order``, splitting hot keys into slices."""
    return KeyOrder.of(df, keys, order).with_running(df, **columns)
