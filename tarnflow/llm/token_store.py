"""Store a tokenized corpus in Parquet list columns, supporting document, token-range and metadata-only reads.

``shards/`` contains ``doc_id, shard, offset, stop, ids`` sorted by ``doc_id``, where ``offset`` and
``stop`` are token offsets within the shard. ``index/`` is written last and records each shard's global
start offset, so texts are tokenized and written only once. All four metadata columns are sorted
within each file, which enables data skipping through row group statistics and page indexes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import Batches, Columns, select_id_and_text, map_batches
from tarnflow.llm.encoding import Encoding, build_id_lists
from tarnflow.llm.lookups import broadcast_if_small
from tarnflow.session import get_shuffle_partitions, get_source_bytes
from tarnflow.storage import Location

_SHARD_SCHEMA = "doc_id long, shard int, offset long, stop long, ids array<int>"
_INDEX_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet encoding for token ids, and the shard, row group and page sizes that control data skipping."""

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_input_bytes: int = 48 * 2**20
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    @property
    def options(self) -> dict[str, object]:
        """Parquet writer options. Format v2 delta-encodes non-dictionary integers, which suits the metadata columns."""
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"ids are encoded as 'dictionary' or 'delta', not {self.id_encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    location: Location

    def write(
        self,
        docs: DataFrame,
        encoding: Encoding,
        layout: TokenStoreLayout = TokenStoreLayout(),
        shards: int | None = None,
    ) -> None:
        """Tokenize ``docs`` and write them to this location, which must be new.

        ``shards`` defaults to an estimate based on input size. Long texts are never truncated, and null
        or empty texts are stored as a single EOS token. Rows are sorted by id (nulls first) and then by
        text, and duplicates are preserved. Other columns are ignored. Empty input produces a readable,
        empty store.
        """

        def tokenize(batches: Batches) -> Iterator[Columns]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch, ids, bounds in encoding.encode(batches):
                position_columns = {
                    "shard": [shard] * len(batch),
                    "offset": tokens_written + bounds[:-1],
                    "stop": tokens_written + bounds[1:],
                }
                yield {
                    "doc_id": batch["doc_id"],
                    **position_columns,
                    "ids": build_id_lists(ids, bounds),
                }
                tokens_written += len(ids)

        texts = select_id_and_text(docs)
        partitioned = texts.repartitionByRange(
            shards or _estimate_shard_count(docs, layout), "doc_id"
        )
        tokenized = map_batches(
            partitioned.sortWithinPartitions("doc_id", "text"), tokenize, _SHARD_SCHEMA
        )
        tokenized.write.options(**layout.options).parquet(
            (self.location / "shards").path
        )

        shard_sizes = (
            self._shards().groupBy("shard").agg(F.max("stop").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            (self.location / "index").path
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` are pushed down to the Parquet page indexes.
        """
        return self._placed(self._shards())

    def metadata(self) -> DataFrame:
        """Return ``documents()`` without ``ids``. Column pruning avoids reading the token pages."""
        return self.documents().drop("ids")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the document slices (``doc_id, start, ids``) in the global token range ``[start, stop)``."""
        overlapping_shards = (
            self._index()
            .filter(F.expr("shard_start + shard_tokens") > start)
            .filter(F.col("shard_start") < stop)
        )
        index_entry = F.struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(index_entry), F.max(index_entry)
        ).first()
        if first is None or start >= stop:
            return self.documents().drop("n_tokens").limit(0)
        shard = F.col("shard")
        shard_df = self._shards().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("stop") > start - first.shard_start))
            & ((shard < last.shard) | (F.col("offset") < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_stop = F.least(F.expr("start + n_tokens"), F.lit(stop))
        sliced_ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return self._placed(shard_df).select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )

    def _placed(self, shard_df: DataFrame) -> DataFrame:
        joined = shard_df.join(broadcast_if_small(self._index()), "shard")
        return joined.selectExpr(
            "doc_id",
            "shard_start + offset AS start",
            "stop - offset AS n_tokens",
            "ids",
        )

    def _shards(self) -> DataFrame:
        return self.location.spark.read.schema(_SHARD_SCHEMA).parquet(
            (self.location / "shards").path
        )

    def _index(self) -> DataFrame:
        return self.location.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.location / "index").path
        )


def _estimate_shard_count(docs: DataFrame, layout: TokenStoreLayout) -> int:
    """Return enough shards to use every core, otherwise favoring large shards to re-encode distinct words less often."""
    spark = docs.sparkSession
    source_bytes = get_source_bytes(docs)
    if source_bytes is None:
        return get_shuffle_partitions(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(source_bytes // layout.shard_input_bytes + 1, parallelism)
