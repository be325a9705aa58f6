"""Build training sequences by power-of-two decomposition.

Each document is split into pieces of the maximum length, and the remainder is split according to the
binary representation of its length. Each piece is a separate sequence, bucketed by length, so there
is no padding and no sequence spans documents. See Pouransari et al., "Dataset Decomposition" (2024).

Tokens are never shuffled or sorted on write. Each task writes its pieces to ``buckets/length=N/`` and
numbers them from 0; ``index/`` is written last and holds the first sequence id per task and bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.arrays import lengths_to_offsets
from tarnflow.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    repartition_if_small,
)
from tarnflow.llm.encoding import Encoding, build_id_lists
from tarnflow.llm.lookups import broadcast_if_small
from tarnflow.session import tuned
from tarnflow.storage import Location

_ROW_GROUP_BYTES = 8 * 2**20
_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, task int, rank long, ids array<int>, length long"
_INDEX_SCHEMA = "length long, task int, first_id long, first_in_bucket long"


def split_into_pieces(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each power-of-two piece, longest first within a document."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    return np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), counts.ravel()
    )


@dataclass(frozen=True)
class LengthBuckets:
    location: Location

    def write(
        self, docs: DataFrame, encoding: Encoding, max_length: int = 2048
    ) -> None:
        """Tokenize ``docs``, split them into pieces and write them to ``location``, which must be a new directory.

        Every token belongs to exactly one piece, regardless of text length. A null or empty text
        produces one piece containing the end token. Duplicate rows and null ids are packed like any
        other row. Other columns are ignored. Empty input produces buckets that read back as empty.
        """
        if max_length < 1 or max_length.bit_count() != 1:
            raise ValueError(
                f"the greatest length must be a power of two, not {max_length}"
            )

        def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            bucket_counts = Counter()
            for batch, token_ids, doc_offsets in encoding.encode(batches):
                doc_indices, lengths = split_into_pieces(
                    np.diff(doc_offsets), max_length
                )
                piece_offsets = lengths_to_offsets(lengths)
                ranks = np.empty_like(lengths)
                for length, count in zip(*np.unique(lengths, return_counts=True)):
                    ranks[lengths == length] = bucket_counts[length] + np.arange(count)
                    bucket_counts[length] += count
                yield {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "task": np.full(len(doc_indices), partition_id),
                    "rank": ranks,
                    "ids": build_id_lists(token_ids, piece_offsets),
                    "length": lengths,
                }

        pieces = map_batches(
            select_id_and_text(repartition_if_small(docs)),
            tokenize_and_split,
            _PIECE_SCHEMA,
        )
        # Keep one writer open per length to avoid sorting the pieces. Each task buffers one row group per writer.
        with tuned(
            docs.sparkSession,
            {
                "spark.sql.maxConcurrentOutputFileWriters": str(
                    max_length.bit_length() + 1
                )
            },
        ):
            writer = pieces.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.partitionBy("length").parquet((self.location / "buckets").path)

        counts = self._pieces().groupBy("length", "task").count()
        global_window = Window.orderBy(F.desc("length"), "task")
        bucket_window = Window.partitionBy("length").orderBy("task")
        windows = {"first_id": global_window, "first_in_bucket": bucket_window}
        offset_columns = {
            name: F.sum("count").over(window) - F.col("count")
            for name, window in windows.items()
        }
        counts.withColumns(offset_columns).write.parquet((self.location / "index").path)

    def sequences(self, batch_tokens: int = 2**19) -> DataFrame:
        """Read the sequences as ``sequence_id, length, batch, doc_id, start, doc_tokens, ids``.

        Filtering on ``length`` prunes the scan to one bucket. Sequence ids are contiguous from 0,
        starting with the longest bucket. ``batch`` is the training batch index within a bucket;
        batches hold ``batch_tokens`` tokens regardless of sequence length.
        """
        index = self.location.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.location / "index").path
        )
        return (
            self._pieces()
            .join(broadcast_if_small(index), ["length", "task"])
            .withColumn("sequence_id", F.expr("first_id + rank"))
            .withColumn(
                "batch",
                F.expr(
                    f"(first_in_bucket + rank) DIV greatest({batch_tokens:d} DIV length, 1)"
                ),
            )
            .select(
                "sequence_id", "length", "batch", "doc_id", "start", "doc_tokens", "ids"
            )
        )

    def _pieces(self) -> DataFrame:
        return self.location.spark.read.schema(_PIECE_SCHEMA).parquet(
            (self.location / "buckets").path
        )
