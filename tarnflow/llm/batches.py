"""Helpers for running NumPy and Arrow code over a corpus in batches of a few megabytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.llm.arrays import lengths_to_offsets, run_starts
from tarnflow.session import estimate_size_bytes

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ALLOCATOR_ENV_VAR = "ARROW_DEFAULT_MEMORY_POOL"
_MIN_TASK_BYTES = 2**20
_SMALL_INPUT_BYTES = 24 * 2**20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols``, to avoid column name collisions in operators."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition the input only if it is small, since it may be a single row group read by a single task."""
    size_bytes = estimate_size_bytes(docs)
    num_tasks = min(
        size_bytes // _MIN_TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(num_tasks, "doc_id")
        if num_tasks > 1 and size_bytes <= _SMALL_INPUT_BYTES
        else docs
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, selecting and casting the named columns it yields to match ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [_to_arrow_array(columns[f.name], f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

    return _map_in_arrow(df, process_partition, spark_schema)


def compute_text_features(
    docs: DataFrame, feature_func: Callable[[pa.Array], Columns], fields: str
) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and the ``fields`` ``feature_func`` computes from its text."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield {"doc_id": batch["doc_id"], **feature_func(batch["text"])}

    return map_batches(
        select_id_and_text(repartition_if_small(docs)),
        process_partition,
        f"doc_id long, {fields}",
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns without a join."""

    def filter_partition(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            yield batch.filter(pa.array(predicate(batch["text"])))

    # Avoid serializing the text twice: include the original only if sanitizing changed it (null or invalid UTF-8).
    is_same = F.col("text").eqNullSafe(sanitized_text())
    row_struct = F.struct("*").withField(
        "text", F.when(~is_same, F.col("text").cast("binary"))
    )
    input_df = repartition_if_small(docs).select(
        sanitized_text().alias("text"),
        is_same.alias("is_same"),
        row_struct.alias("row"),
    )
    original_text = F.when(F.col("is_same"), F.col("text")).otherwise(
        F.col("row.text").cast("string")
    )
    filtered_df = _map_in_arrow(input_df, filter_partition, input_df.schema)
    return filtered_df.select(
        F.col("row").withField("text", original_text).alias("row")
    ).select("row.*")


def split_text_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of up to roughly ``limit`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise([*run_starts(byte_offsets // limit), len(batch)]):
            yield batch.slice(start, end - start)


def iter_sorted_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per group. The ``keys`` columns must be numeric, and the input must be sorted by them."""

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*key_columns), len(batch)]):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` and release unused memory, which Spark's reused workers would otherwise hold indefinitely."""

    def with_memory_release(batches: Batches) -> Batches:
        for batch in batches:
            _release_memory()
            yield batch

    def process_partition(batches: Batches) -> Batches:
        yield from func(with_memory_release(batches))
        _release_memory()

    # Sharing the system allocator lets NumPy and Arrow reuse each other's freed memory.
    df.sparkSession.sparkContext.environment.setdefault(_ALLOCATOR_ENV_VAR, "system")
    return _limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size to bound off-heap memory use, unless the session already sets a limit."""
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    return df
