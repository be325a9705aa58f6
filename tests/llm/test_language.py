from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import runs
from tarnflow.llm.arrays import lengths_to_offsets
from tarnflow.llm.language import fit_language_model, identify_languages, viterbi
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    recorded,
)

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "th wh ing er ly st",
    "bb": "ción que ño za ll ue",
    "cc": "да ру ски но ве",
    "dd": "中 文 字 語 言",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        (900, None, "aa"),
        (901, generate_text(1, 500, SYLLABLES["aa"]), None),
        (None, "", "bb"),
        rows[0],
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        examples_per_language=20,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=4), st.integers(0, 10**6))
def test_viterbi_finds_optimal_path_for_each_text(lengths, seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(np.array(lengths, int))
    scores = rng.normal(size=(3, 6))
    prior = rng.normal(size=3)
    ids = rng.integers(6, size=offsets[-1])
    labels = viterbi(scores, ids, offsets, prior, penalty=0.8)
    for start, end in pairwise(np.unique(offsets)):

        def score_path(path):
            return (
                prior[path[0]]
                + scores[path, ids[start:end]].sum()
                - 0.8 * np.count_nonzero(np.diff(path))
            )

        assert score_path(labels[start:end]) == pytest.approx(
            max(map(score_path, product(range(3), repeat=end - start)))
        )


def test_mixed_language_text_is_labelled_by_span(spark, model):
    with_loan_word = f"{generate_text(1, 20, SYLLABLES['aa'])} ñoción {generate_text(2, 20, SYLLABLES['aa'])}"
    segments = [
        ("aa", with_loan_word),
        ("bb", generate_text(3, 15, SYLLABLES["bb"])),
        ("cc", "Руски"),
        ("dd", "中文"),
    ]
    text = f"😀 {segments[0][1]}. {segments[1][1]}: {segments[2][1]}{segments[3][1]}!"
    (result,) = identify_languages(
        create_corpus_df(spark, [(1, text)]), model
    ).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    assert result.lang == "aa" and 0.5 < result.score < 0.8


def test_handles_edge_case_documents(spark, model):
    late_switch_text = f"{generate_text(1, 9000, SYLLABLES['aa'])} {generate_text(2, 20_000, SYLLABLES['bb'])}"
    rows = [*make_edge_case_documents(), (1, "שלום"), (2, "ि́"), (3, late_switch_text)]
    results = identify_languages(create_corpus_df(spark, rows), model).collect()
    results_by_id = {row.doc_id: row for row in results}
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in results if row[1:] == ("und", 0, [])} == {
        9000,
        9001,
        9002,
        9003,
        2,
    }
    assert (
        results_by_id[1].lang in SYLLABLES
        and results_by_id[1].score == 0
        and results_by_id[3].lang == "bb"
    )
    assert all(0 <= row.score <= 1 for row in results)


def test_handles_empty_inputs(spark, model):
    empty_df = create_corpus_df(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    assert identify_languages(
        create_corpus_df(spark, [(1, None)]), model
    ).collect() == [(1, "und", 0, [])]
    empty_model = fit_language_model(empty_df.withColumn("lang", F.lit("aa")))
    assert identify_languages(
        create_corpus_df(spark, [(1, "word")]), empty_model
    ).first()[:3] == (1, "und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = dict(recorded(data_dir, "documents", "doc_id", "lang"))
    held_out_rows = runs.languages(spark, data_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )
