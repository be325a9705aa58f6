from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm import runs
from tarnflow.llm.encoding import Encoding
from tarnflow.llm.packing import LengthBuckets, split_into_pieces
from tarnflow.llm.token_store import TokenStoreLayout, TokenStore
from tests.llm.corpora import (
    checksum,
    create_corpus_df,
    get_reference_token_ids,
    make_edge_case_documents,
    generate_text,
    recorded,
)

ROWS = [
    *((1000 - 7 * i, generate_text(i, 3 * i)) for i in range(200)),
    *make_edge_case_documents(),
]
FRAGMENTS = (
    st.characters(codec="utf-8")
    | st.text(st.characters(codec="latin-1"), max_size=4)
    | st.sampled_from(
        [" ", "\n", "'s", "'LL", "Σ", "\u0301", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=6)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=40, max_size=60))
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name, texts):
    encoding = Encoding.from_file(tokenizer_dir / name, 1)
    texts = [*texts, " ".join(f"a{chr(code)}B {chr(code) * 2}." for code in range(256))]
    batches = [
        pa.record_batch({"text": batch_texts}) for batch_texts in (texts[:30], texts)
    ]
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in encoding.encode(batches)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == get_reference_token_ids(encoding, [*texts[:30], *texts])


@pytest.mark.parametrize(
    "id_encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_documents_and_token_ranges(
    spark, folder, encoding, id_encoding, stored_as
):
    store = TokenStore(folder)
    store.write(
        create_corpus_df(spark, ROWS),
        encoding,
        TokenStoreLayout(id_encoding, row_group_bytes=2**14, page_rows=8),
        shards=3,
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = get_reference_token_ids(encoding, (text for _, text in sorted_rows))
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(sorted_rows, starts, ids)
    ]
    assert store.documents().orderBy("start").collect() == expected

    all_tokens = [token for tokens in ids for token in tokens]
    for start, stop in [
        (0, 1),
        (5, 90_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            store.tokens(start, stop).collect(), key=lambda chunk: chunk.start
        )
        assert [token for chunk in chunks for token in chunk.ids] == all_tokens[
            start:stop
        ]

    paths = sorted(Path(folder.path, "shards").glob("*.parquet"))
    assert [i for path in paths for i in pq.read_table(path)["doc_id"].to_pylist()] == [
        row[0] for row in sorted_rows
    ]
    footer = pq.read_metadata(paths[0])
    first_column = footer.row_group(0).column(0)
    last_column = footer.row_group(0).column(footer.num_columns - 1)
    assert (
        footer.num_row_groups > 1
        and stored_as in last_column.encodings
        and "DELTA_BINARY_PACKED" in first_column.encodings
    )
    assert first_column.has_column_index and last_column.has_offset_index


def test_shard_count_scales_with_input_size_and_is_not_inflated_by_join(
    spark, folder, encoding
):
    create_corpus_df(spark, ROWS[:200]).select("doc_id", "text").write.parquet(
        (folder / "docs").path
    )
    docs_df = spark.read.parquet((folder / "docs").path)
    input_bytes = sum(
        path.stat().st_size for path in Path(folder.path, "docs").glob("*.parquet")
    )
    joined_df = docs_df.join(spark.range(900, 1001).toDF("doc_id"), "doc_id", "left")
    TokenStore(folder).write(
        joined_df, encoding, TokenStoreLayout(shard_input_bytes=input_bytes // 11)
    )
    assert len(list(Path(folder.path, "shards").glob("*.parquet"))) == 12


def test_metadata_reads_prune_ids_column_and_push_down_filters(
    spark, folder, encoding, capsys
):
    store = TokenStore(folder)
    store.write(create_corpus_df(spark, []), encoding)
    assert store.documents().count() == 0
    store.metadata().filter("doc_id = 5").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "ids:" not in plan


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_into_pieces(np.array([1, 8, 21, 7]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


def test_sequences_cover_each_token_once_and_batches_have_equal_token_counts(
    spark, folder, encoding
):
    buckets = LengthBuckets(folder)
    buckets.write(create_corpus_df(spark, ROWS), encoding, max_length=64)
    sequences = buckets.sequences(batch_tokens=256).orderBy("sequence_id").collect()
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [seq.length for seq in sequences] == sorted(
        (len(seq.ids) for seq in sequences), reverse=True
    )
    assert {seq.length for seq in sequences} == {1, 2, 4, 8, 16, 32, 64}

    actual = Counter(
        (seq.doc_id, seq.doc_tokens, *token)
        for seq in sequences
        for token in enumerate(seq.ids, seq.start)
    )
    encoded = zip(ROWS, get_reference_token_ids(encoding, (text for _, text in ROWS)))
    assert actual == Counter(
        (row[0], len(ids), *token) for row, ids in encoded for token in enumerate(ids)
    )

    batch_token_counts = defaultdict(Counter)
    for seq in sequences:
        batch_token_counts[seq.length][seq.batch] += seq.length
    assert all(
        counts[batch] == 256
        for counts in batch_token_counts.values()
        for batch in range(len(counts) - 1)
    )


def test_packing_handles_empty_input_and_rejects_non_power_of_two_length(
    spark, folder, encoding
):
    assert runs.pack(create_corpus_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        LengthBuckets(folder).write(
            create_corpus_df(spark, []), encoding, max_length=100
        )


def test_recorded_documents_round_trip(spark, data_dir, encoding):
    doc_ids, texts = zip(*sorted(recorded(data_dir, "documents", "doc_id", "text")))
    tokens_by_doc = dict(zip(doc_ids, get_reference_token_ids(encoding, texts)))
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(runs.token_files(spark, data_dir).collect()) == expected

    token_counts = Counter()
    for piece in sorted(runs.packed_sequences(spark, data_dir).collect()):
        assert (piece.start, piece.offset) == (
            token_counts[piece.doc_id],
            0,
        ) and piece.length <= 2048
        assert piece.ids_crc32 == checksum(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
