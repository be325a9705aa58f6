from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm.batches import filter_texts, iter_sorted_groups, split_text_batches
from tarnflow.llm.words import Alphabet
from tests.llm.corpora import create_corpus_df, make_edge_case_documents

LETTERS = Alphabet([r"\p{Ideographic}", r"\p{L}"])


@settings(deadline=None)
@given(st.lists(st.text("aB é中😀.\x00\n𠀀", max_size=12), max_size=6))
def test_words_and_spans_match_reference_regex(texts):
    words = LETTERS.split(pa.array(["skipped", *texts]).slice(1), solitary=1)
    word_indices = np.arange(len(words.ids))
    spans = words.spans(word_indices, word_indices)
    actual = zip(
        words.owners,
        words.vocabulary.take(words.ids).to_pylist(),
        spans["start"],
        spans["end"],
    )
    pattern = regex.compile(r"(?V1)\p{Ideographic}|[\p{L}--\p{Ideographic}]+")
    expected = [
        (i, match[0], *match.span())
        for i, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    assert list(actual) == expected


def test_split_text_batches_preserves_rows_without_splitting_long_texts():
    texts = ["a" * size for size in (3, 4, 50, 0, 2, 9, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in split_text_batches(
            iter([pa.record_batch({"text": texts})]), limit=10
        )
    ]
    assert len(slices) > 1 and sum(slices, []) == texts


def test_groups_are_merged_across_batches():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3]))
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3]]


def test_filter_texts_preserves_schema_and_matching_rows(spark):
    docs_df = create_corpus_df(spark, [*make_edge_case_documents(), (1, "drop me")])
    filtered_df = filter_texts(
        docs_df, lambda texts: np.asarray(pc.not_equal(texts, "drop me"))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id != 1
    )


def test_invalid_utf8_is_replaced_only_for_predicate_evaluation(spark):
    # Synthetic input with deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    filtered_df = filter_texts(
        docs_df, lambda texts: np.asarray(pc.equal(texts, "a�b"))
    )
    assert filtered_df.selectExpr("hex(text)").first()[0] == "61FF62"
