import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnflow.llm import runs
from tarnflow.llm.segments import ExtremeValueLaw, maximal_segments
from tarnflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    recorded,
)

# Synthetic insults used as test data.
INSULTS = ["zorkhead", "zorkface", "zorkish", "zorkling", "vexnit"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def find_max_segments_recursively(
    scores: list[int], start: int, end: int
) -> list[tuple]:
    spans = [
        (span_start, span_end)
        for span_start in range(start, end)
        for span_end in range(span_start + 1, end + 1)
    ]
    best_start, best_end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(start, start),
    )
    if sum(scores[best_start:best_end]) <= 0:
        return []
    best_segment = (best_start, best_end, sum(scores[best_start:best_end]))
    return [
        *find_max_segments_recursively(scores, start, best_start),
        best_segment,
        *find_max_segments_recursively(scores, best_end, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 80))
        for i in range(300)
    ]
    duplicates = [
        (1000 + i, generate_toxic_text(0) + " harmless bystander") for i in range(60)
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i, _ in rows),
        *((i, 1) for i, _ in duplicates),
    ]
    labels += [(0, 0), (1, None), (None, 1), (9000, 0), (9001, 1), (77777, 1)]
    docs_df = create_corpus_df(spark, [*rows, *duplicates, *make_edge_case_documents()])
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(scores) == find_max_segments_recursively(
        scores, 0, len(scores)
    )


def test_surprisal_decreases_with_text_length():
    surprisal = ExtremeValueLaw(rate=0.01, decay=1).surprise(
        np.array([5.0, 5.0, 5000.0]), np.array([100, 10**5, 100])
    )
    assert surprisal == pytest.approx(
        [
            -np.log(1 - np.exp(-np.exp(-5))),
            -np.log(1 - np.exp(-1000 * np.exp(-5))),
            5000,
        ]
    )


def test_reports_each_toxic_span_in_long_text_as_passage(spark, model):
    first = "ZORKHEAD vexnit, zorkface"
    second = "zorkwit zorkish"
    text = f"é😀 {generate_text(1, 9000)} {first} {generate_text(2, 9000)} {second}"
    (result,) = score_toxicity(create_corpus_df(spark, [(1, text)]), model).collect()
    assert result.score > 0.9
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]


def test_does_not_flag_edge_cases_or_benign_words_from_duplicated_toxic_text(
    spark, model
):
    clean_rows = [*make_edge_case_documents(), (1, "harmless bystander")]
    docs_df = create_corpus_df(spark, [*clean_rows, (2, generate_toxic_text(999))])
    assert Counter(
        drop_toxic(docs_df, model).select("doc_id", "text").collect()
    ) == Counter(clean_rows)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(create_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_score_is_zero_when_training_labels_lack_a_class(spark, labels):
    docs_df = create_corpus_df(spark, [(1, generate_toxic_text(1))])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, model).collect() == [(1, 0.0, [])]


def test_held_out_accuracy_on_recorded_documents(spark, data_dir):
    true_labels = dict(recorded(data_dir, "labels", "doc_id", "toxic"))
    predictions = runs.toxicity(spark, data_dir).collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    )
    assert len(predictions) == len(recorded(data_dir, "documents", "doc_id"))
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
