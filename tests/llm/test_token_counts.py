import operator
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tarnflow.llm import runs, transducer
from tarnflow.llm.token_counts import count_tokens
from tarnflow.llm.transducer import Transducer, Vocabulary, prefix_scan
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    recorded,
)

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "a",
    "aa",
    "the",
    "ing",
    "tion",
    "=",
    "--",
    ".",
    "é",
    "про",
    "中",
    "😀",
    "1",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=str(tokenizer_dir / runs.COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_file(tokenizer_dir / runs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def machine(vocabulary):
    return Transducer(vocabulary)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_composed_chunk_counts_match_sentencepiece_on_concatenated_text(
    machine, library, chunks
):
    prefixes = prefix_scan(machine.state_maps(pa.array(chunks)), machine.compose)
    assert [machine.tokens(prefix) for prefix in prefixes] == [
        len(library.encode(text)) for text in accumulate(chunks)
    ]


def test_counts_match_sentencepiece_for_random_vocabulary_pieces(
    machine, library, vocabulary
):
    rng = random.Random(0)
    pieces = list(vocabulary.scores)
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(2000)]
    assert list(map(machine.tokens, machine.state_maps(pa.array(texts)))) == list(
        map(len, library.encode(texts))
    )


def test_state_cache_eviction_does_not_change_counts(vocabulary, library, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_STATES", 20)
    small_cache_transducer = Transducer(vocabulary)
    text = generate_text(1, 300)
    assert small_cache_transducer.tokens(
        *small_cache_transducer.state_maps(pa.array([text]))
    ) == len(library.encode(text))


@given(st.lists(st.text(max_size=2), max_size=20))
def test_prefix_scan_preserves_order(items):
    assert prefix_scan(items, operator.add) == list(accumulate(items))


def test_long_texts_are_counted_in_chunks(spark, vocabulary, library):
    def build_expected_row(doc_id, text):
        cumulative_counts = tuple(
            len(library.encode(text[:end]))
            for end in range(997, max(len(text), 1) + 997, 997)
        )
        return doc_id, len(text.encode()), cumulative_counts[-1], cumulative_counts

    rows = [
        (doc_id, text and text[:20_000]) for doc_id, text in make_edge_case_documents()
    ]
    rows += [
        (1, " " * 3000 + "a"),
        (1, "a😀\n" * 997),
        (None, "é" * 998),
        (None, "é" * 998),
        (2, "é" * 997),
    ]
    results = count_tokens(
        create_corpus_df(spark, rows), vocabulary, chunk_chars=997
    ).collect()
    assert Counter((*row[:3], tuple(row[3])) for row in results) == Counter(
        build_expected_row(i, text or "") for i, text in rows
    )
    assert count_tokens(create_corpus_df(spark, []), vocabulary).count() == 0


def test_counts_text_spanning_many_default_size_chunks(spark, vocabulary, library):
    text = generate_text(1, 60_000, "ba 😀 ko é \n")
    assert count_tokens(
        create_corpus_df(spark, [(1, text)]), vocabulary
    ).first().n_tokens == len(library.encode(text))


def test_sample_corpus_counts_match_sentencepiece(spark, data_dir, library):
    documents = sorted(recorded(data_dir, "documents", "doc_id", "text"))
    counts = map(len, library.encode([text for _, text in documents]))
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(documents, counts)
    ]
    assert sorted(runs.token_counts(spark, data_dir).collect()) == expected
