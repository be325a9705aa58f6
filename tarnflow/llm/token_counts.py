"""Compute exact token counts with a compiled transducer, without materializing tokens.

Short texts are counted as a single chunk within their partition. Long texts are split at arbitrary
offsets, each chunk is converted to a state map independently, and a prefix scan composes the maps.
This parallelizes large documents across tasks, and only those documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    repartition_if_small,
    split_text_batches,
)
from tarnflow.llm.transducer import (
    INITIAL_STATE,
    SPACE,
    StateMap,
    Transducer,
    Vocabulary,
    prefix_scan,
)

_STATE_TYPE = "array<struct<ending: string, before: string, lag: int>>"
_TOKEN_COUNTS_SCHEMA = "doc_id long, n_bytes long, running_tokens array<long>"
_TEXT_KEY_COLUMNS = ("doc_id", "n_bytes", "digest")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and the cumulative ``running_tokens`` for each row.

    ``running_tokens[i]`` is the token count of the first ``(i + 1) * chunk_chars`` characters, which is
    useful for truncating to a token budget. Counts match SentencePiece, excluding BOS and EOS tokens.
    Null and empty texts have zero tokens. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    texts = select_id_and_text(repartition_if_small(docs)).withColumn(
        "n_bytes", F.octet_length("text")
    )
    is_long = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    chunks = _build_chunk_state_maps(texts.filter(is_long), vocabulary, chunk_chars)
    counts = _count_tokens_unchunked(texts.filter(~is_long), vocabulary).unionByName(
        _scan(chunks, vocabulary)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        F.element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def _count_tokens_unchunked(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Iterator[Columns]:
        transducer = Transducer(vocabulary)
        for batch in split_text_batches(batches):
            counts = [
                [transducer.tokens(state_map)]
                for state_map in transducer.state_maps(batch["text"])
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "running_tokens": counts,
            }

    return map_batches(texts, count_batch_tokens, _TOKEN_COUNTS_SCHEMA)


def _build_chunk_state_maps(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    def compute_state_maps(batches: Batches) -> Iterator[Columns]:
        transducer = None
        for batch in split_text_batches(batches):
            transducer = transducer or Transducer(vocabulary)
            map_columns = dict(
                zip(StateMap._fields, zip(*transducer.state_maps(batch["text"])))
            )
            yield {
                **{name: batch[name] for name in (*_TEXT_KEY_COLUMNS, "chunk")},
                **map_columns,
            }

    chunk_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars:d}}}+"), 0)
    keyed = texts.select(
        "doc_id",
        "n_bytes",
        F.sha2("text", 256).alias("digest"),
        chunk_texts.alias("pieces"),
    )
    chunks = keyed.select(
        *_TEXT_KEY_COLUMNS, F.posexplode("pieces").alias("chunk", "text")
    )
    schema = f"doc_id long, n_bytes long, digest string, chunk int, head string, count long, exit {_STATE_TYPE}"
    return map_batches(
        chunks.repartition(*_TEXT_KEY_COLUMNS, "chunk"), compute_state_maps, schema
    )


def _scan(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compose each text's state maps in chunk order. Duplicate rows are computed once and then replicated."""

    def deserialize_state_map(chunk: dict) -> StateMap:
        state = chunk["exit"] and tuple(
            tuple(entry.values()) for entry in chunk["exit"]
        )
        return StateMap(chunk["head"], chunk["count"], state)

    def compute_running_counts(batches: Batches) -> Iterator[Columns]:
        transducer = None
        for batch in batches:
            transducer = transducer or Transducer(vocabulary)
            state, count = transducer.run(INITIAL_STATE, SPACE)
            seeded_maps = (
                [StateMap("", count, state), *map(deserialize_state_map, maps)]
                for maps in batch["maps"].to_pylist()
            )
            counts = [
                [prefix.count for prefix in prefix_scan(maps, transducer.compose)[1:]]
                for maps in seeded_maps
            ]
            yield {
                **{name: batch[name] for name in ("doc_id", "n_bytes", "copies")},
                "running_tokens": counts,
            }

    maps = F.array_sort(F.collect_set(F.struct("chunk", *StateMap._fields)))
    maps_by_text = chunks.groupBy(*_TEXT_KEY_COLUMNS).agg(
        maps.alias("maps"), F.count_if(F.col("chunk") == 0).alias("copies")
    )
    scanned = map_batches(
        maps_by_text, compute_running_counts, f"{_TOKEN_COUNTS_SCHEMA}, copies int"
    )
    return scanned.selectExpr(
        "doc_id",
        "n_bytes",
        "explode(array_repeat(running_tokens, copies)) AS running_tokens",
    )
