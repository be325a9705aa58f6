"""An ordered stream-stream join that packs many rows into each state store entry.

Spark's join writes every row to its state store and reads the store once for every pair. Here, the
rows of a micro-batch that share a key and time slot are joined as a single bundle, and matched
bundles are then exploded into row pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.joins import RangeJoin, to_interval, microseconds

# The local property that passes the micro-batch's watermark to tasks, in microseconds.
WATERMARK_PROPERTY = "tarnflow.watermark"

_BUNDLE_ROWS = 2048
_BUFFER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class BundledJoin:
    """An ordered ``join`` without a lookback, run on rows bundled into time slots of length ``slot``.

    It drops the same late rows as the unbundled join and emits the same pairs, each once. Every retained
    left row is emitted, but it also appears with nulls for each joined bundle that has no match for it.
    """

    join: RangeJoin
    slot: timedelta

    def __post_init__(self) -> None:
        if (self.join.how, self.join.earlier, self.join.later) != (
            "left_outer",
            None,
            timedelta(0),
        ):
            raise ValueError("only an ordered join without a lookback can be bundled")

    def pack(self, df: DataFrame, side: str) -> DataFrame:
        """Pack ``df`` into bundles, each with its join keys, hot-key salt and maximum event time."""
        time_col = self.join.time
        slot_micros = microseconds(self.slot)
        salted = self.join.scattered(df, side)
        fields = df.columns
        keys = [*self.join.keys, *salted.columns[len(fields) :]]

        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _buffer_batches(batches):
                ordered = table.sort_by(
                    [(name, "ascending") for name in (*keys, time_col)]
                )
                offsets = _find_bundle_boundaries(ordered, keys, time_col, slot_micros)
                bundles = pa.ListArray.from_arrays(
                    offsets, ordered.select(fields).to_struct_array().combine_chunks()
                )
                last_rows = ordered.select([*keys, time_col]).take(offsets[1:] - 1)
                yield from last_rows.append_column("rows", bundles).to_batches()

        schema = salted.select(
            *keys, time_col, F.array(F.struct(*fields)).alias("rows")
        ).schema
        return salted.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *keys
        ).mapInArrow(build_bundles, schema)

    def match(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join each watermarked left bundle to the right bundles in the same or earlier time slots."""
        time_col = self.join.time
        micros = F.unix_micros(self.join.time)
        start = F.timestamp_micros(
            micros - F.pmod(micros, F.lit(microseconds(self.slot)))
        )
        left = left.withColumn(time_col, start)
        right = right.withColumn(time_col, start + to_interval(self.slot))
        return (
            replace(self.join, later=self.slot)
            .match_cells(left, right)
            .select("left", "right")
        )

    def unpack(self, matched: DataFrame) -> DataFrame:
        """Explode matched bundles into pairs of ``left`` and ``right`` rows."""
        left_rows = matched.select(
            F.explode("left.rows").alias("left"), F.col("right.rows").alias("partners")
        )
        candidates = left_rows.select(
            "left", F.posexplode_outer("partners").alias("place", "right")
        )
        is_match = F.col("right")[self.join.time] <= F.col("left")[self.join.time]
        is_earliest = F.zeroifnull("place") == 0
        return candidates.filter(is_match | is_earliest).select(
            "left", F.when(is_match, F.col("right")).alias("right")
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_bundle_boundaries(
    ordered: pa.Table, keys: Sequence[str], time_col: str, slot_micros: int
) -> np.ndarray:
    """Return bundle offsets. Spark drops late bundles whole, so each potentially late row gets its own bundle."""
    watermark = TaskContext.get().getLocalProperty(WATERMARK_PROPERTY)
    micros = ordered[time_col].cast(pa.int64()).fill_null(0).to_numpy()
    is_on_time = micros > int(watermark) if watermark else np.zeros(len(micros), bool)
    same_bundle = (
        is_on_time[1:] & is_on_time[:-1] & (np.diff(micros // slot_micros) == 0)
    )
    for name in keys:
        same_bundle &= (
            pc.equal(ordered[name][1:], ordered[name][:-1]).fill_null(False).to_numpy()
        )
    same_bundle[_BUNDLE_ROWS - 1 :: _BUNDLE_ROWS] = False
    return np.flatnonzero(np.r_[True, ~same_bundle, True])
