"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds in toxic versus clean text, smoothed by a Dirichlet prior. A linear
scan finds all maximal segments, an extreme value distribution gives each one's surprisal in a clean
text of that length, and logistic regression maps a text's total surprisal to a probability. A short
toxic passage in a long text is therefore not averaged out, and length alone does not raise the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import (
    distinct_pairs,
    build_list_array,
    run_starts,
    build_struct_array,
)
from tarnflow.llm.batches import (
    Batches,
    Columns,
    compute_text_features,
    select_id_and_text,
    filter_texts,
    map_batches,
    repartition_if_small,
    split_text_batches,
)
from tarnflow.llm.lookups import Workspace, join_lookup
from tarnflow.llm.minhash import shingle_hashes
from tarnflow.llm.segments import ExtremeValueLaw, maximal_segments
from tarnflow.llm.words import Alphabet, Words

MAX_EXAMPLES = 50_000
PASSAGE_SIGNIFICANCE_LEVEL = 0.05

_LETTERS = Alphabet([r"\p{Ideographic}", r"[\p{L}\p{M}\p{N}]"])
_STEM_LENGTHS = range(8, 2, -1)
_PRIOR_WORDS = 2.0
_MIN_LOG_ODDS = 2.0
_MIN_EVIDENCE = 8.0
_MIN_EXAMPLES = 2
_COMPETING_TERM_RATIO = 0.25
_MIN_GAP_PENALTY = 0.01
_NUM_FOLDS = 5


def _words(texts: pa.Array) -> Words:
    return _LETTERS.split(texts, solitary=1).folded()


def _iter_candidate_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield each word's terms, most specific first: the word plus a trailing space, then stems (null if too short)."""
    yield pc.binary_join_element_wise(vocabulary, " ", "")
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


@dataclass(frozen=True)
class Lexicon:
    """Word and stem counts per class, out of ``toxic_words`` and ``clean_words``. Each word counts once per text."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_words: int
    clean_words: int

    @property
    def toxic_share(self) -> float:
        return (self.toxic_words + 1) / (self.toxic_words + self.clean_words + 2)

    @property
    def log_odds(self) -> np.ndarray:
        """Smoothed log-odds per term. The prior is neutral: its pseudocounts are proportional to class size."""
        share = self.toxic_share
        return np.log(
            (self.toxic / share + _PRIOR_WORDS)
            / (self.clean / (1 - share) + _PRIOR_WORDS)
        )

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of each term's counts against the null hypothesis that it is neutral."""
        total = np.maximum(self.toxic + self.clean, 1)
        class_stats = (
            (self.toxic, self.toxic_share),
            (self.clean, 1 - self.toxic_share),
        )
        return sum(
            count * np.log(np.maximum(count, 1) / (total * share))
            for count, share in class_stats
        )

    @property
    def gap_cost(self) -> float:
        """The penalty per out-of-lexicon word: a first-order estimate of their pooled negative log-odds."""
        excess = self.toxic.sum() / (self.toxic_words + 1) - self.clean.sum() / (
            self.clean_words + 1
        )
        return max(excess, _MIN_GAP_PENALTY)

    def telling(self, is_eligible: np.ndarray | bool = True) -> Lexicon:
        """Return a lexicon of the eligible terms that meet both the log-odds and evidence thresholds."""
        idx = np.flatnonzero(
            (self.log_odds >= _MIN_LOG_ODDS)
            & (self.evidence >= _MIN_EVIDENCE)
            & is_eligible
        )
        return Lexicon(
            self.terms.take(idx),
            self.toxic[idx],
            self.clean[idx],
            self.toxic_words,
            self.clean_words,
        )

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words that match the lexicon and the highest-evidence term ID for each."""
        matches = np.stack(
            [
                pc.index_in(terms, self.terms).fill_null(-1)
                for terms in _iter_candidate_terms(words.vocabulary)
            ]
        )
        best_match = np.append(self.evidence, -np.inf)[matches].argmax(axis=0)
        term_ids = matches[best_match, np.arange(len(best_match))][words.ids]
        positions = np.flatnonzero(term_ids >= 0)
        return positions, term_ids[positions]

    def segments(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each maximal segment's first word, last word and score. A run of unmatched words is one step."""
        positions, term_ids = self.match(words)
        gaps = np.diff(positions, prepend=-1) - 1
        step_scores = np.stack([-self.gap_cost * gaps, self.log_odds[term_ids]], axis=1)
        segments = [
            (positions[first + start // 2], positions[first + stop // 2 - 1], score)
            for first, end in pairwise(
                [*run_starts(words.owners_at(positions)), len(positions)]
            )
            for start, stop, score in maximal_segments(
                [0.0, *step_scores[first:end].ravel()[1:].tolist()]
            )
        ]
        first_words, last_words, scores = np.array(segments, float).reshape(-1, 3).T
        return first_words.astype(np.int64), last_words.astype(np.int64), scores


def _pool_surprisal(
    surprisal: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return log1p of each text's total surprisal over significant segments, or of its maximum if there are none."""
    total = np.zeros(num_texts)
    np.add.at(
        total,
        text_indices,
        surprisal * (surprisal >= -math.log(PASSAGE_SIGNIFICANCE_LEVEL)),
    )
    np.maximum.at(total, text_indices, surprisal)
    return np.log1p(total)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ExtremeValueLaw
    intercept: float
    slope: float

    def describe(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        first_words, last_words, scores = self.lexicon.segments(words)
        text_indices = words.owners_at(first_words)
        surprisal = self.chance.surprise(scores, words.counts[text_indices])
        is_significant = surprisal >= -math.log(PASSAGE_SIGNIFICANCE_LEVEL)
        spans = words.spans(first_words[is_significant], last_words[is_significant])
        passages = build_struct_array(
            **spans,
            log_odds=scores[is_significant],
            p_value=np.exp(-surprisal[is_significant]),
        )
        return {
            "score": _sigmoid(
                self.intercept
                + self.slope * _pool_surprisal(surprisal, text_indices, len(texts))
            ),
            "passages": build_list_array(
                text_indices[is_significant], len(texts), passages
            ),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and significant ``passages``.

    Texts of any length are scanned in full, without a shuffle. Null and empty texts get no passages
    and the model's lowest score. Rows are scored independently, so duplicate rows and null IDs are
    preserved. Other columns are ignored.
    """
    fields = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
    return compute_text_features(docs, model.describe, fields)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: model.describe(texts)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` hash-sampled documents that ``labels`` marks as ``toxic`` 0 or 1.

    The sample limit also bounds the model size. Null labels and IDs are ignored, and a document with
    conflicting labels is treated as toxic. If either class has no examples, the model scores everything 0.
    """
    with Workspace() as workspace:
        examples = _sample_training_examples(docs, labels, max_examples, workspace)
        word_counts = np.zeros((2, _NUM_FOLDS), np.int64)
        for toxic, fold, num_words in (
            examples.groupBy("toxic", "fold").sum("words").collect()
        ):
            word_counts[int(toxic), fold] = num_words
        if not word_counts.sum(axis=1).all():
            empty_lexicon = Lexicon(
                pa.array([], pa.string()), np.zeros(0), np.zeros(0), 0, 0
            )
            return ToxicityModel(empty_lexicon, ExtremeValueLaw(1, 1), -math.inf, 0)
        candidates = _build_candidate_lexicon(
            examples, *word_counts.sum(axis=1).tolist()
        )
        toxic, clean, support = _count_terms_by_fold(examples, candidates)

        def fit_lexicon(fold_mask: np.ndarray) -> Lexicon:
            clean_words, toxic_words = word_counts @ fold_mask
            lexicon = Lexicon(
                candidates.terms,
                toxic @ fold_mask,
                clean @ fold_mask,
                toxic_words,
                clean_words,
            )
            return lexicon.telling(support @ fold_mask >= _MIN_EXAMPLES)

        fold_lexicons = [
            fit_lexicon(fold_mask) for fold_mask in 1 - np.eye(_NUM_FOLDS, dtype=int)
        ]
        return _calibrate_model(
            fit_lexicon(np.ones(_NUM_FOLDS, int)),
            _score_held_out_segments(examples, fold_lexicons),
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, workspace: Workspace
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash and label so that copies cannot make rare words look toxic."""
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = workspace.save(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )

    def compute_minhashes(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _words(batch["text"])
            hashes, offsets = shingle_hashes(words, 5)
            minhashes = np.minimum.reduceat(hashes, offsets[:-1]).view(np.int64)
            distinct_counts = np.bincount(
                distinct_pairs(words.owners, words.ids)[0], minlength=len(batch)
            )
            yield {
                "family": minhashes,
                "toxic": batch["toxic"],
                "words": distinct_counts,
                "text": batch["text"],
            }

    labelled = join_lookup(
        select_id_and_text(repartition_if_small(docs)), sampled_labels, "doc_id"
    )
    hashed = map_batches(
        labelled,
        compute_minhashes,
        "family long, toxic boolean, words long, text string",
    )
    deduped = hashed.groupBy("family", "toxic").agg(
        F.max(F.struct("words", "text")).alias("example")
    )
    return workspace.save(
        deduped.select(
            F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"), "toxic", "example.*"
        )
    ).rows


def _build_candidate_lexicon(
    examples: DataFrame, clean_words: int, toxic_words: int
) -> Lexicon:
    """Count every word and stem in the examples and keep those overrepresented in toxic text."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _words(batch["text"])
            text_indices, ids = distinct_pairs(words.owners, words.ids)
            is_toxic = np.asarray(batch["toxic"])[text_indices]
            toxic, clean = (
                np.bincount(ids[mask], minlength=len(words.vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            for terms in _iter_candidate_terms(words.vocabulary):
                valid, encoded = (
                    np.flatnonzero(terms.is_valid()),
                    terms.drop_null().dictionary_encode(),
                )
                num_toxic, num_clean = (
                    np.bincount(encoded.indices, freq[valid]).astype(int)
                    for freq in (toxic, clean)
                )
                yield {
                    "term": encoded.dictionary,
                    "toxic": num_toxic,
                    "clean": num_clean,
                }

    partial_counts = map_batches(
        examples, count_terms, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    is_overrepresented = F.col("toxic") / toxic_words > F.col(
        "clean"
    ) / clean_words * math.exp(_MIN_LOG_ODDS)
    table = (
        counts.filter(is_overrepresented & (F.col("toxic") >= _MIN_EXAMPLES))
        .toArrow()
        .sort_by("term")
    )
    toxic = table["toxic"].to_numpy()
    clean = table["clean"].to_numpy()
    return Lexicon(
        table["term"].combine_chunks(), toxic, clean, toxic_words, clean_words
    ).telling()


def _count_terms_by_fold(examples: DataFrame, candidates: Lexicon) -> np.ndarray:
    """Return the toxic count, clean count and number of toxic examples, each by term and fold.

    Each word counts only towards its highest-evidence term. A toxic example is not attributed to
    terms with far less evidence than its strongest term, which better explains the label.
    """

    def attribute_matches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _words(batch["text"])
            positions, term_ids = candidates.match(words)
            matches = np.stack(
                [words.owners_at(positions), term_ids, words.ids[positions]]
            )
            text_indices, term_ids, _ = np.unique(matches, axis=1)
            evidence = candidates.evidence[term_ids]
            max_evidence = np.zeros(len(batch))
            np.maximum.at(max_evidence, text_indices, evidence)
            is_clean = ~np.asarray(batch["toxic"])[text_indices]
            is_attributed = ~is_clean & (
                evidence >= _COMPETING_TERM_RATIO * max_evidence[text_indices]
            )
            is_first = np.isin(
                np.arange(len(term_ids)), run_starts(text_indices, term_ids)
            )
            flags = {
                "toxic": is_attributed,
                "clean": is_clean,
                "support": is_attributed & is_first,
            }
            yield {"term": term_ids, "fold": batch["fold"].take(text_indices), **flags}

    hits = map_batches(
        examples,
        attribute_matches,
        "term long, fold long, toxic boolean, clean boolean, support boolean",
    )
    totals = (
        hits.groupBy("term", "fold")
        .agg(*map(F.count_if, ("toxic", "clean", "support")))
        .toArrow()
    )
    term_ids, folds, *counts = (column.to_numpy() for column in totals.columns)
    fold_counts = np.zeros((3, len(candidates.terms), _NUM_FOLDS), np.int64)
    fold_counts[:, term_ids, folds] = counts
    return fold_counts


def _score_held_out_segments(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Return each example's label, word count and segment scores, using the lexicon fitted without its fold."""

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                words = _words(held_out["text"])
                first_words, _, scores = lexicon.segments(words)
                score_lists = build_list_array(
                    words.owners_at(first_words), len(held_out), pa.array(scores)
                )
                yield {
                    "toxic": held_out["toxic"],
                    "words": words.counts,
                    "scores": score_lists,
                }

    return map_batches(
        examples, score_batches, "toxic boolean, words long, scores array<double>"
    ).toArrow()


def _calibrate_model(lexicon: Lexicon, held_out: pa.Table) -> ToxicityModel:
    is_toxic = held_out["toxic"].to_numpy()
    word_counts = held_out["words"].to_numpy()
    score_lists = held_out["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_indices = pc.list_parent_indices(score_lists).to_numpy()
    clean_scores = scores[~is_toxic[text_indices]]
    null_model = ExtremeValueLaw.fit(
        word_counts[~is_toxic].sum(), len(clean_scores), math.fsum(clean_scores)
    )
    pooled = _pool_surprisal(
        null_model.surprise(scores, word_counts[text_indices]),
        text_indices,
        len(word_counts),
    )
    order = np.lexsort([is_toxic, pooled])
    return ToxicityModel(
        lexicon, null_model, *_fit_logistic(pooled[order], is_toxic[order])
    )


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> tuple[float, float]:
    """Fit an intercept and non-negative slope by Newton's method. ``ridge`` keeps them finite on separable classes."""
    design = np.stack([np.ones_like(values), values], axis=1)
    weights = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design @ weights)
        hessian = (design.T * predicted * (1 - predicted)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge * weights
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
