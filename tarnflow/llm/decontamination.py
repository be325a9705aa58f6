"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task builds a word-level index over a few megabytes of documents at a time, runs a backward
search for every benchmark window, locates the matches and merges them into spans to remove.
Matching is exact, and the corpus is never shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A
window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter but
has at least one word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    build_list_array,
    concat_ranges,
    build_struct_array,
)
from tarnflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    select_id_and_text,
    filter_texts,
    map_batches,
    repartition_if_small,
    split_text_batches,
    sanitized_text,
)
from tarnflow.llm.fm_index import FMIndex
from tarnflow.llm.lookups import anti_join
from tarnflow.llm.words import Alphabet, Words
from tarnflow.storage import snapshot

_WORD_CHARACTERS = Alphabet([r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"])
_SEPARATOR = 1
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"item_ids array<string>, word_spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if it has a match and matches cover at least ``1 / one_in`` of its words.

    Each index covers ``shard_bytes`` of text. The benchmark is broadcast in blocks of about
    ``block_bytes``, with one pass over the corpus per block. Neither size affects the results.
    """

    window_words: int = 13
    one_in: int = 20
    shard_bytes: int = SLICE_BYTES
    block_bytes: int = 16 * 2**20


def _words(texts: pa.Array) -> Words:
    return _WORD_CHARACTERS.split(texts).folded(pc.ascii_lower)


class _BenchmarkWindows:
    """The word n-gram windows for one block of benchmark items."""

    def __init__(self, items: pa.Table, width: int):
        words = _words(items["text"].combine_chunks())
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        self.item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._words = words.ids
        self._items = np.repeat(np.arange(len(items)), window_counts)
        self._starts = concat_ranges(words.bounds[:-1], window_counts)
        self._lengths = np.minimum(words.counts, width)[self._items]

    def find_in(
        self, shard: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word offsets of all matches, then the distinct (document, item) index pairs."""
        index = FMIndex(
            np.insert(shard.ids + _SEPARATOR + 1, shard.bounds[1:], _SEPARATOR)
        )
        word_ids = (
            pc.index_in(self._vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()[self._words]
        )
        oov_prefix_sums = lengths_to_offsets(word_ids < 0)
        candidates = np.flatnonzero(
            oov_prefix_sums[self._starts]
            == oov_prefix_sums[self._starts + self._lengths]
        )
        rows, counts = index.search(
            word_ids + _SEPARATOR + 1,
            self._starts[candidates],
            self._lengths[candidates],
        )

        # Identical windows map to the same index rows. Deduplicate across items so each is located only once.
        matches = np.stack([rows, counts, self._lengths[candidates]])[:, counts > 0]
        item_indices = self._items[candidates[counts > 0]]
        (rows, counts, lengths), window_to_ngram = np.unique(
            matches, axis=1, return_inverse=True
        )
        ngrams = np.repeat(np.arange(len(rows)), counts)
        positions = index.locate(concat_ranges(rows, counts))
        doc_indices = (
            np.searchsorted(
                shard.bounds + np.arange(len(shard.bounds)), positions, "right"
            )
            - 1
        )
        starts = positions - doc_indices
        pairs = _join_pairs(
            distinct_pairs(doc_indices, ngrams),
            distinct_pairs(window_to_ngram.ravel(), item_indices),
        )
        return starts, starts + lengths[ngrams], *pairs


def _join_pairs(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join ``(a, b)`` in ``left`` to ``(b, c)`` in ``right`` and return distinct ``(a, c)``. ``right`` must be sorted."""
    starts, ends = (
        np.searchsorted(right[0], left[1], side) for side in ("left", "right")
    )
    return distinct_pairs(
        np.repeat(left[0], ends - starts),
        right[1][concat_ranges(starts, ends - starts)],
    )


def _merged(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_indices = words.owners_at(starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _search_shard(
    texts: pa.Array,
    windows: _BenchmarkWindows,
    rule: ContaminationRule,
    prior_matches: pa.RecordBatch | None = None,
) -> Columns:
    """Search one shard for ``windows`` and merge the results with ``prior_matches`` from earlier benchmark blocks."""
    words = _words(texts)
    starts, ends, matched_docs, matched_items = windows.find_in(words)
    doc_items = pa.table(
        {"holder": matched_docs, "item": windows.item_ids.take(matched_items)}
    )
    if prior_matches is not None:
        spans = prior_matches["word_spans"]
        item_ids = prior_matches["item_ids"]
        offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts = np.concatenate(
            [starts, offsets + spans.flatten().field("start").to_numpy()]
        )
        ends = np.concatenate([ends, offsets + spans.flatten().field("end").to_numpy()])
        prior_doc_items = pa.table(
            [pc.list_parent_indices(item_ids), item_ids.flatten()],
            schema=doc_items.schema,
        )
        doc_items = pa.concat_tables([doc_items, prior_doc_items])
    doc_items = (
        doc_items.drop_null()
        .group_by(["holder", "item"], use_threads=False)
        .aggregate([])
    )
    doc_items = doc_items.sort_by([("holder", "ascending"), ("item", "ascending")])
    starts, ends = _merged(words, starts, ends)
    doc_indices = words.owners_at(starts)
    offsets = words.bounds[doc_indices]
    n_hit = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (rule.one_in * n_hit >= words.counts),
        "item_ids": build_list_array(
            doc_items["holder"].to_numpy(),
            len(texts),
            doc_items["item"].combine_chunks(),
        ),
        "word_spans": build_list_array(
            doc_indices,
            len(texts),
            build_struct_array(start=starts - offsets, end=ends - offsets),
        ),
        "spans": build_list_array(
            doc_indices, len(texts), build_struct_array(**words.spans(starts, ends - 1))
        ),
    }


def _split_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> list[DataFrame]:
    """Measure the benchmark and hash-partition its items into blocks small enough to broadcast."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitized_text().alias("text")
    )
    size_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((size_bytes or 1) / rule.block_bytes)
    if num_blocks == 1:
        return [items]
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == i).distinct() for i in range(num_blocks)]


def _search_all_blocks(
    docs: DataFrame, blocks: list[DataFrame], rule: ContaminationRule, schema: str
) -> DataFrame:
    """Scan the corpus once per benchmark block, materializing the texts and accumulated matches between passes."""

    def search_block(df: DataFrame, block: DataFrame, schema: str) -> DataFrame:
        windows = _BenchmarkWindows(block.toArrow(), rule.window_words)
        has_prior_matches = "word_spans" in df.columns

        def process_partition(batches: Batches) -> Iterator[Columns]:
            for shard in split_text_batches(batches, rule.shard_bytes):
                matches = _search_shard(
                    shard["text"], windows, rule, shard if has_prior_matches else None
                )
                yield {"doc_id": shard["doc_id"], "text": shard["text"], **matches}

        return map_batches(df, process_partition, schema)

    df, checkpoint = select_id_and_text(repartition_if_small(docs)), None
    for block in blocks[:-1]:
        matches_df = search_block(
            df, block, f"doc_id long, text string, {_MATCHES_SCHEMA}"
        )
        checkpoint = (
            checkpoint.replaced_by(matches_df) if checkpoint else snapshot(matches_df)
        )
        df = checkpoint.rows
    return search_block(df, blocks[-1], schema)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, contaminated``, matched ``item_ids`` and merged ``spans`` to remove per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Item ids are deduplicated and sorted as
    strings; an item with a null id still matches but is not listed. Null and empty texts have no
    words in either input. A text longer than a shard is indexed whole. Duplicate rows and null
    document ids are preserved, and other columns are ignored. An empty benchmark matches nothing.
    """
    schema = f"doc_id long, n_words long, n_hit long, contaminated boolean, item_ids array<string>, spans {_SPANS_TYPE}"
    return _search_all_blocks(docs, _split_benchmark(benchmark, rule), rule, schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out the contaminated rows of ``docs``, preserving all columns."""
    blocks = _split_benchmark(benchmark, rule)
    if len(blocks) > 1:
        flagged_df = _search_all_blocks(
            docs, blocks, rule, "text string, contaminated boolean"
        ).filter("contaminated")
        return anti_join(
            docs,
            F.sha2(sanitized_text(), 256),
            flagged_df.select(F.sha2("text", 256)).distinct(),
        )
    windows = _BenchmarkWindows(blocks[0].toArrow(), rule.window_words)
    return filter_texts(
        docs, lambda texts: ~_search_shard(texts, windows, rule)["contaminated"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, keeping the uncontaminated parts. Spans must be sorted and non-overlapping."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text).cast("long")))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return F.when(text.isNotNull(), F.array_join(parts, ""))
