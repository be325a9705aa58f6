"""Four ways to join events to a key's updates, each with different semantics.

* ``join_streams_ordered``: every update at or before the event.
* ``join_streams_full``: every update, keeping unmatched rows of both inputs.
* ``join_stream_static``: the row in a table snapshot, even if it is newer than the event.
* ``join_stream_asof``: the latest update as of the event time.

All return the struct columns ``left`` and ``right``, null where a side is missing.
Use ``flatten_join`` to flatten them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.keyed import join_null_safe
from tarnflow.operators.ordered import last_before, with_running
from tarnflow.operators.skew import HotKeys
from tarnflow.operators.transforms import union_all

ONE_HOUR = timedelta(hours=1)

# Number of salt buckets per key when a stream's hot keys are unknown.
STREAM_SALT_BUCKETS = 4

# The watermarked event-time column of a streaming ``RangeJoin`` input.
EVENT_TIME_COLUMN = "_clock"

# Time bucket width as a multiple of the join range, large enough that few rows span two buckets.
_RANGES_PER_BUCKET = 4


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {microseconds(duration)} MICROSECONDS")


def with_watermark(df: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Set a watermark so stateful operators can drop rows more than ``delay`` behind the maximum ``time``."""
    return df.withWatermark(time, f"{microseconds(delay)} microseconds")


def flatten_join(joined: DataFrame, left: str, right: str) -> DataFrame:
    """Flatten the right struct and then the left, using ``left`` and ``right`` as prefixes for shared field names.

    Any other columns follow unchanged.
    """
    fields_by_side = {
        side: joined.schema[side].dataType.names for side in ("left", "right")
    }
    shared_fields = set(fields_by_side["left"]) & set(fields_by_side["right"])
    columns = [
        F.col(side)[name].alias(f"{prefix}_{name}" if name in shared_fields else name)
        for side, prefix in (("right", right), ("left", left))
        for name in fields_by_side[side]
    ]
    return joined.select(
        *columns, *(name for name in joined.columns if name not in fields_by_side)
    )


def coalesce_key(key: str) -> Column:
    """Return the join key from whichever side of an outer join is present."""
    return F.coalesce(f"left.{key}", f"right.{key}").alias(key)


def is_doubtful() -> Column:
    """Return whether a ``RangeJoin.match_cells`` row is unmatched in its cell but has replicas in other cells."""
    return F.coalesce(F.col("copy.of") > 1, F.lit(False))


@dataclass(frozen=True)
class RangeJoin:
    """An outer range join on ``keys``, matching right rows up to ``earlier`` before or ``later`` after a left row.

    A bound of ``None`` means unbounded. Each key is split into sub-partitions (cells) so that every
    matching pair lands in exactly one: by time bucket if both bounds are set, and by salt if the key
    is hot on either side. A row replicated to several cells is unmatched only if all its replicas
    are, which ``settle`` reconciles after the join.
    """

    keys: Sequence[str]
    how: str
    time: str | None = None
    earlier: timedelta | None = None
    later: timedelta | None = None
    hot_left: HotKeys = HotKeys()
    hot_right: HotKeys = HotKeys()
    use_buckets: bool = True

    @classmethod
    def ordered(
        cls, keys: Sequence[str], time: str, lookback: timedelta | None = None
    ) -> RangeJoin:
        """Create a left outer join matching each left row to right rows at or before it, within ``lookback``."""
        return cls(keys, "left_outer", time, earlier=lookback, later=timedelta(0))

    @classmethod
    def full(
        cls,
        keys: Sequence[str],
        time: str | None = None,
        within: timedelta | None = None,
    ) -> RangeJoin:
        """Create a full outer join matching rows at most ``within`` apart."""
        return cls(keys, "full_outer", time, earlier=within, later=within)

    @property
    def needs_settling(self) -> bool:
        """Whether an outer side is replicated across cells, so its unmatched rows need reconciliation."""
        return bool(
            self.hot_right
            or self.how == "full_outer"
            and (self.hot_left or self._is_bucketed)
        )

    @property
    def _is_bucketed(self) -> bool:
        return self.use_buckets and self.earlier is not None and self.later is not None

    @property
    def _hot(self) -> dict[str, HotKeys]:
        return {
            "left": self.hot_left.beside(self.hot_right),
            "right": self.hot_right.beside(self.hot_left),
        }

    def require_streamable(self) -> None:
        if self.later is None or self.how == "full_outer" and self.earlier is None:
            raise ValueError(
                "an outer join of streams needs a time bound to tell when a row stays unmatched"
            )

    def apply(
        self, left: DataFrame, right: DataFrame, delay: timedelta = ONE_HOUR
    ) -> DataFrame:
        """Join two batch or two streaming DataFrames, returning a result that can be written to any sink.

        Replicas cannot be reconciled inside a streaming query, so streams use only the salting and
        bucketing that need no reconciliation. ``tarnflow.jobs.joins.join_topics`` has no such limit.
        """
        if left.isStreaming:
            self.require_streamable()
            plan = replace(self, hot_right=HotKeys())
            if plan.needs_settling:
                plan = replace(plan, hot_left=HotKeys(), use_buckets=False)
            return plan.match_cells(
                *(self.watermarked(stream, delay) for stream in (left, right))
            )
        hot_left, hot_right = HotKeys.find_for_pairs([left, right], self.keys)
        plan = replace(self, hot_left=hot_left, hot_right=hot_right)
        return plan.settle(plan.match_cells(left, right))

    def watermarked(self, stream: DataFrame, delay: timedelta) -> DataFrame:
        """Add a watermarked ``EVENT_TIME_COLUMN``.

        The time is clamped to just after the Unix epoch, as Spark's initial watermark would drop anything earlier.
        """
        event_time = F.greatest(self.time, F.timestamp_seconds(F.lit(1)))
        return with_watermark(
            stream.withColumn(EVENT_TIME_COLUMN, event_time), EVENT_TIME_COLUMN, delay
        )

    def scattered(self, df: DataFrame, side: str) -> DataFrame:
        """Add a salt column, unless it already exists or ``side`` has no hot keys."""
        hot_keys = self._hot[side]
        salt_col = f"_{side}_piece"
        return (
            hot_keys.scatter(df, self.keys, salt_col)
            if hot_keys and salt_col not in df.columns
            else df
        )

    def match_cells(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join within each cell. If ``needs_settling``, pass the result, or each micro-batch, to ``settle``."""
        left, right = self._in_cells(left, "left"), self._in_cells(right, "right")

        def get_column_pairs(role: str) -> list[tuple[Column, Column]]:
            suffixes = [
                name.removeprefix("left")
                for name in left.columns
                if name.startswith(f"left_{role}_")
            ]
            return [
                (F.col(f"left{suffix}"), F.col(f"right{suffix}")) for suffix in suffixes
            ]

        conditions = [
            left_key == right_key for left_key, right_key in get_column_pairs("on")
        ]
        for left_time, right_time in get_column_pairs("at"):
            if self.earlier is not None:
                conditions.append(right_time >= left_time - to_interval(self.earlier))
            if self.later is not None:
                conditions.append(right_time <= left_time + to_interval(self.later))
        joined = left.join(right, reduce(and_, conditions), self.how)
        if not self.needs_settling:
            return joined.select("left", "right")
        unmatched_replica = F.when(F.isnull("right"), F.col("left_copy")).when(
            F.isnull("left"), F.col("right_copy")
        )
        return joined.select("left", "right", unmatched_replica.alias("copy"))

    def settle(self, joined: DataFrame) -> DataFrame:
        """Reconcile replicas: emit a replicated row as unmatched once, and only if none of its replicas matched.

        On a stream, all replicas share an event time and so are evicted from state in the same micro-batch.
        """
        if not self.needs_settling:
            return joined
        columns = [name for name in joined.columns if name != "copy"]
        confirmed_unmatched = (
            joined.filter(is_doubtful())
            .groupBy(*columns, F.col("copy.of").alias("copies"))
            .agg(
                F.count("*").alias("unmatched"),
                F.count_if("copy.is_first").alias("originals"),
            )
            .filter(F.col("unmatched") == F.col("originals") * F.col("copies"))
            .withColumn("original_no", F.explode(F.sequence(F.lit(1), "originals")))
        )
        return union_all(
            df.select(*columns)
            for df in (joined.filter(~is_doubtful()), confirmed_unmatched)
        )

    def _in_cells(self, df: DataFrame, side: str) -> DataFrame:
        with_cells = self.scattered(df, side)
        join_keys = list(self.keys)
        replica_count, is_first = F.lit(1), F.lit(True)
        hot_keys = self._hot
        other_side = "right" if side == "left" else "left"
        if hot_keys[side]:
            join_keys.append(f"_{side}_piece")
        if hot_keys[other_side]:
            join_keys.append(f"_{other_side}_piece")
            with_cells = hot_keys[other_side].replicate(
                with_cells, self.keys, join_keys[-1]
            )
            replica_count = hot_keys[other_side].count_for(self.keys)
            is_first = F.col(join_keys[-1]) == 0
        if self._is_bucketed:
            join_keys.append("_bucket")
            if side == "left":
                with_cells = with_cells.withColumn(
                    "_bucket", self._bucket(timedelta(0))
                )
            else:
                first_bucket = self._bucket(-self.later)
                last_bucket = self._bucket(self.earlier)
                with_cells = with_cells.withColumn(
                    "_bucket", F.explode(F.sequence(first_bucket, last_bucket))
                )
                replica_count = replica_count * (last_bucket - first_bucket + 1)
                is_first = is_first & (F.col("_bucket") == first_bucket)
        return with_cells.select(
            F.struct(*(name for name in df.columns if name != EVENT_TIME_COLUMN)).alias(
                side
            ),
            F.struct(
                replica_count.cast("long").alias("of"), is_first.alias("is_first")
            ).alias(f"{side}_copy"),
            *(
                F.col(name).alias(f"{side}_at_{name}")
                for name in (self.time, EVENT_TIME_COLUMN)
                if name in df.columns
            ),
            *(F.col(name).alias(f"{side}_on_{name}") for name in join_keys),
        )

    def _bucket(self, offset: timedelta) -> Column:
        width_micros = _RANGES_PER_BUCKET * microseconds(
            max(self.earlier + self.later, timedelta(seconds=1))
        )
        return F.coalesce(
            F.floor((F.unix_micros(self.time) + microseconds(offset)) / width_micros),
            F.lit(0),
        )


def join_streams_ordered(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    delay: timedelta = ONE_HOUR,
    lookback: timedelta | None = None,
    spread: int = STREAM_SALT_BUCKETS,
) -> DataFrame:
    """Left outer join each left row to every right row at or before its event time.

    On streams, an unmatched row is emitted once the watermark passes it. Without ``lookback``, right
    rows stay in state indefinitely. A stream's hot keys cannot be known in advance, so the left rows
    of every key are salted into ``spread`` buckets and the right rows are replicated to each.
    Batch inputs are profiled for hot keys instead.
    """
    join = replace(
        RangeJoin.ordered(keys, time, lookback), hot_left=HotKeys(spread=spread)
    )
    return join.apply(left, right, delay)


def join_streams_full(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str | None = None,
    within: timedelta | None = None,
    delay: timedelta = ONE_HOUR,
) -> DataFrame:
    """Perform a many-to-many full outer join. Streaming inputs require ``time`` and ``within``."""
    return RangeJoin.full(keys, time, within).apply(left, right, delay)


def join_stream_static(
    events: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys = HotKeys(),
) -> DataFrame:
    """Left join events to a keyed table's snapshot, using null-safe equality as the table's row identity does.

    Spark broadcasts the table if it is small enough. For a larger table, events with ``hot_keys``
    are salted across several tasks and the matching table row is replicated to each.
    """
    left = F.struct(*events.columns).alias("left")
    right = F.struct(*table.columns).alias("right")
    if hot_keys:
        events = hot_keys.scatter(events, keys, "_piece")
        table = hot_keys.replicate(table, keys, "_piece")
        keys = [*keys, "_piece"]
    return join_null_safe(
        events.select(*keys, left), table.select(*keys, right), keys, "left"
    ).select("left", "right")


def join_stream_asof(
    events: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Perform an as-of join, returning exactly one row per event with its key's latest update at or before it.

    The first ``order`` column is the timestamp, and updates sort before events with the same one. The
    other columns break ties between updates. The inputs are unioned and ordered per key, which
    avoids a many-to-many join.
    For streams, ``tarnflow.streaming.state.BatchLog`` persists the updates between micro-batches.
    """
    time_col, *tie_breakers = order

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        is_event = F.lit(side == "left").alias("_is_event")
        return df.select(*keys, *order, is_event, F.struct(*df.columns).alias(side))

    combined = union_all(
        [
            tag_side(events, "left"),
            tag_side(updates.dropna(subset=list(keys)), "_update"),
        ]
    )
    matched = with_running(
        combined,
        keys,
        [time_col, "_is_event", *tie_breakers],
        right=last_before(F.col("_update")),
    )
    return matched.filter("_is_event").select("left", "right")
