import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarnflow.llm import runs
from tarnflow.llm.jaccard import SimilarityConfig, jaccard_join
from tarnflow.llm.minhash import CandidateFilter, compute_posteriors, compute_signatures
from tarnflow.llm.words import Alphabet
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    recorded,
)


def brute_force_similarity_join(rows) -> Counter:
    def get_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    doc_shingles = [
        (doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    cluster_ids, degrees = {doc_id: doc_id for doc_id, _ in doc_shingles}, Counter()
    for (i, (left_id, left)), (j, (right_id, right)) in combinations(
        enumerate(doc_shingles), 2
    ):
        min_size, max_size = sorted([len(left), len(right)])
        if 5 * min_size >= 4 * max_size and 5 * len(left & right) >= 4 * len(
            left | right
        ):
            degrees.update([i, j])
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    null_id_rows = [(None, None, 0)] * (len(rows) - len(doc_shingles))
    return Counter(
        [
            *(
                (doc_id, cluster_ids[doc_id], degrees[i])
                for i, (doc_id, _) in enumerate(doc_shingles)
            ),
            *null_id_rows,
        ]
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_degrees_and_clusters_match_brute_force_across_blocks(spark, no_broadcasts):
    near_duplicates = [
        apply_random_edits(generate_text(1, 150), seed, seed % 5) for seed in range(70)
    ]
    transitive_chain = [
        make_numbered_words(6 * step, 6 * step + 100, "c") for step in range(12)
    ]
    at_threshold = [make_numbered_words(0, 54), make_numbered_words(0, 44)]
    below_threshold = [make_numbered_words(0, 54, "v"), make_numbered_words(0, 43, "v")]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(seed, 40)}" for seed in range(100, 120)
    ]
    length_edge_cases = [
        "one two",
        "One  TWO",
        "one two three",
        apply_random_edits(generate_text(-1, 30_000), 1, 50),
    ]
    texts = [
        *near_duplicates,
        *transitive_chain,
        *at_threshold,
        *below_threshold,
        *boilerplate,
        *length_edge_cases,
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        *make_edge_case_documents(),
        (500, generate_text(7, 30)),
        (501, generate_text(8, 30)),
        (501, generate_text(7, 30)),
    ]
    result_df = jaccard_join(
        create_corpus_df(spark, rows), SimilarityConfig(block_docs=9)
    )
    assert Counter(result_df.collect()) == brute_force_similarity_join(rows)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = brute_force_similarity_join(
        recorded(data_dir, "documents", "doc_id", "text")
    )
    assert Counter(runs.near_duplicates(spark, data_dir).collect()) == expected


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    for num_matches in (20, 26, 32):
        likelihood = similarity**num_matches * (1 - similarity) ** (32 - num_matches)
        expected = likelihood[similarity >= 0.8].sum() / likelihood.sum()
        assert compute_posteriors(32, 0.8)[num_matches] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize("shared_words, survivors", [(84, 300), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_at_half_threshold(
    shared_words, survivors
):
    candidate_filter = CandidateFilter.design(0.8, 1e-5)
    texts = [
        make_numbered_words(0, end, f"p{pair}-")
        for pair in range(300)
        for end in (104, shared_words)
    ]
    signatures = compute_signatures(
        Alphabet([r"\S"]).split(pa.array(texts)), 5, candidate_filter.size
    )
    left_indices, _ = candidate_filter.pairs(
        signatures, np.triu(np.ones((600, 600), bool), 1)
    )
    assert len(left_indices) == survivors
