"""Hot key detection and salting for skewed data.

Sampling only affects how work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.session import estimate_size_bytes, get_shuffle_partitions

MIN_SPLIT_ROWS_CONF = "spark.tarnflow.minPieceRows"

_DEFAULT_MIN_SPLIT_ROWS = 20_000
_STORED_BYTES_PER_ROW = 25
_SAMPLES_PER_SPLIT = 100
_SPLITS_PER_TASK = 8
_MAX_SPLITS = 8192
_PAIRS_PER_ROW = 50
_MIN_SAMPLES = 3


def is_too_small_to_cut(df: DataFrame) -> bool:
    """Return whether ``df`` would yield too few splits to justify hot key detection."""
    return (
        estimate_size_bytes(df)
        < 4 * _get_min_split_rows(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample about a hundred rows per minimum-size split."""
    return df.sample(fraction=_get_sample_fraction(df.sparkSession), seed=0)


def estimate_split_count(spark: SparkSession, sampled_rows: int) -> int:
    """Estimate the number of equal-size splits for an input whose planning sample has ``sampled_rows`` rows."""
    splits_by_size = int(
        sampled_rows / _get_sample_fraction(spark) / _get_min_split_rows(spark)
    )
    return min(
        splits_by_size, _SPLITS_PER_TASK * get_shuffle_partitions(spark), _MAX_SPLITS
    )


def get_hot_key_threshold(spark: SparkSession, total_splits: int) -> float:
    """Return the split count above which a key is hot: half of one task's share of ``total_splits``, at least 1."""
    return max(1, total_splits / get_shuffle_partitions(spark) / 2)


def _get_max_hot_keys(spark: SparkSession) -> int:
    """Return an upper bound on the number of keys that can each exceed half a task's share of the work."""
    return 2 * get_shuffle_partitions(spark)


def _get_min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS_CONF, str(_DEFAULT_MIN_SPLIT_ROWS)))


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SPLIT / _get_min_split_rows(spark))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of one join input, stored in ``pieces`` as (key hash, split count) pairs.

    All other keys get ``spread`` splits, which allows salting keys that are not known in advance.
    """

    pieces: Sequence[Sequence[int]] = ()
    spread: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> HotKeys:
        """Detect hot keys in ``df``. Pass any expensive key derivation as ``prepare``, which runs after sampling."""
        if is_too_small_to_cut(df):
            return cls()
        sample = prepare(sample_for_planning(df)).select(_key_hash(keys).alias("hash"))
        counts = sample.rollup("hash").count().orderBy(F.desc("count"), "hash")
        top_key_counts = dict(
            counts.limit(_get_max_hot_keys(df.sparkSession) + 1).collect()
        )
        sampled_rows = top_key_counts.pop(None, 0)
        total_splits = estimate_split_count(df.sparkSession, sampled_rows)
        threshold = get_hot_key_threshold(df.sparkSession, total_splits)
        split_counts = (
            (key, math.ceil(total_splits * count / sampled_rows))
            for key, count in top_key_counts.items()
        )
        return cls(
            [(key, splits) for key, splits in split_counts if splits > threshold]
        )

    @classmethod
    def find_for_pairs(
        cls,
        inputs: Sequence[DataFrame],
        keys: Sequence[str],
        prepare: Sequence[Callable[[DataFrame], DataFrame]] = (lambda df: df,) * 2,
    ) -> tuple[HotKeys, HotKeys]:
        """Detect hot keys on both sides of a many-to-many join, costing each key by input rows and output pairs."""
        spark = inputs[0].sparkSession
        max_pairs = math.prod(
            estimate_size_bytes(df) // _STORED_BYTES_PER_ROW for df in inputs
        )
        if (
            all(map(is_too_small_to_cut, inputs))
            and max_pairs < 16 * _get_min_split_rows(spark) * _PAIRS_PER_ROW
        ):
            return cls(), cls()
        left, right = (
            transform(sample_for_planning(df)).select(
                _key_hash(keys).alias("hash"), F.lit(side == 0).alias("is_left")
            )
            for side, (df, transform) in enumerate(zip(inputs, prepare))
        )
        left_count = F.count_if("is_left")
        right_count = F.count_if(~F.col("is_left"))
        # Measured in sampled rows, like the counts. One or two samples on a side are too noisy to estimate pairs from.
        pair_cost = F.when(
            F.least(left_count, right_count) >= _MIN_SAMPLES,
            left_count / _get_sample_fraction(spark) * right_count / _PAIRS_PER_ROW,
        )
        aggregates = [
            left_count.alias("l"),
            right_count.alias("r"),
            F.zeroifnull(pair_cost).alias("pairs"),
        ]
        counts = left.union(right).rollup("hash").agg(*aggregates)
        ranked = counts.orderBy(
            F.isnotnull("hash"), F.expr("l + r + pairs").desc(), "hash"
        )
        total_counts, *top_keys = ranked.take(_get_max_hot_keys(spark) + 1) or [None]
        if not top_keys:
            return cls(), cls()
        total_cost = (
            total_counts.l + total_counts.r + sum(row.pairs for row in top_keys)
        )
        total_splits = estimate_split_count(spark, total_cost)

        def get_hot_keys(side: str) -> HotKeys:
            split_counts = (
                (
                    row.hash,
                    math.ceil(total_splits * (row[side] + row.pairs) / total_cost),
                )
                for row in top_keys
            )
            return cls(
                [
                    (key, splits)
                    for key, splits in split_counts
                    if splits > get_hot_key_threshold(spark, total_splits)
                ]
            )

        return get_hot_keys("l"), get_hot_keys("r")

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.spread > 1

    def beside(self, other: HotKeys) -> HotKeys:
        """Reduce the split counts of keys that are also hot in ``other``, since the two sides' counts multiply."""
        other_splits = dict(other.pieces)
        reduced_splits = [
            (key, math.ceil(splits / math.sqrt(min(splits, other_splits.get(key, 1)))))
            for key, splits in self.pieces
        ]
        return HotKeys(reduced_splits, self.spread)

    def count_for(self, keys: Sequence[str]) -> Column:
        """Return the split count for each row's key."""
        split_counts = dict(self.pieces)
        if not split_counts:
            return F.lit(self.spread)
        lookup = F.map_from_arrays(
            F.lit(list(split_counts)).cast("array<long>"),
            F.lit(list(split_counts.values())),
        )
        return F.when(
            _key_hash(keys).isin(*split_counts), lookup[_key_hash(keys)]
        ).otherwise(self.spread)

    def scatter(
        self, df: DataFrame, keys: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Salt each row using a hash of its content, so that task retries assign the same salt."""
        hashable_columns = [
            column for column, dtype in df.dtypes if "map<" not in dtype
        ]
        return df.withColumn(
            salt_column,
            F.pmod(F.xxhash64(*hashable_columns), self.count_for(keys)).cast("int"),
        )

    def replicate(
        self, df: DataFrame, keys: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Replicate each row of the other join input once per salt value of its key."""
        return df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), self.count_for(keys) - 1))
        )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting hot keys to spread them across tasks.

    Adaptive query execution does not split a skewed join when the lookup comes directly from an aggregation.
    If ``df`` is expensive to sample, pass a cheaper DataFrame with the same keys as ``like``.
    """
    hot_keys = HotKeys.find(df if like is None else like, [key])
    if not hot_keys:
        return df.join(lookup_df, key, how)
    salted_df = hot_keys.scatter(df, [key], "_piece")
    replicated_df = hot_keys.replicate(lookup_df, [key], "_piece")
    return salted_df.join(replicated_df, [key, "_piece"], how).drop("_piece")


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that both inputs match even if one uses an int and the other a long."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
