"""Span-level language identification.

A word's script rules out the languages that do not use it. The remaining languages score the word by
its character n-grams, and the Viterbi algorithm finds the best label sequence given a penalty for
each language switch. A single foreign word therefore keeps its sentence's language, while a foreign
sentence becomes a separate span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    run_starts,
    mix64,
    build_struct_array,
    sums,
)
from tarnflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    repartition_if_small,
    split_text_batches,
)
from tarnflow.llm.words import Alphabet, TextBuffer, Words, decode

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256

# Unicode names of the recognized scripts. All other letters share one additional class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

_SCRIPT_RANGES = Alphabet(
    [*(rf"[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]" for name in SCRIPTS), r"\p{L}"]
)
_SCRIPT_CLASSES = len(SCRIPTS) + 2
_LETTERS = Alphabet([r"\p{L}"])
_MIN_SCRIPT_SHARE = 0.02
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_UNSEEN_SHARE = 0.01
_MAX_WORD_MARGIN = 6.0
_EXCLUDED_SCORE = -1000.0
_LANGUAGES_PER_FULL_SLICE = 8


def _words(texts: pa.Array) -> Words:
    return _SCRIPT_RANGES.split(texts).folded()


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word index and hash bucket of every character n-gram in the space-padded words."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = decode(TextBuffer.of(padded).data).astype(np.uint64)
    word_ids = np.repeat(np.arange(len(padded)), pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[offset:])
        valid_starts = np.flatnonzero(word_ids[: len(hashes)] == word_ids[offset:])
        yield word_ids[valid_starts], (
            hashes[valid_starts] >> (64 - _BUCKET_BITS)
        ).astype(np.int64)


def viterbi(
    scores: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each word's best label, given emission scores ``scores[label, ids[word]]`` and a ``penalty`` per switch.

    All texts are decoded together, sorted longest first, so each step is a few vectorized operations on a slice.
    """
    word_counts = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    steps = np.arange(len(ids)) - np.repeat(offsets[:-1], word_counts)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, word_counts)
    packed_ids = np.empty_like(ids)
    packed_ids[packed_indices] = ids
    # The forward pass updates each column to hold each label's best path score relative to the overall best.
    path_scores = scores.take(packed_ids, axis=1)
    prev_scores = np.repeat(prior[:, None], len(word_counts), axis=1)
    step_ranges = list(pairwise(step_offsets.tolist()))
    for start, end in step_ranges:
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(ids))
    for (start, end), (prev_start, _) in pairwise(reversed(step_ranges)):
        next_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=path_scores[next_labels, positions[prev_slice]] >= -penalty,
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """A character n-gram model holding each language's log prior, n-gram bucket log-probabilities and scripts."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language scores of each vocabulary entry, and whether any language uses its script."""
        vocab_size = len(words.vocabulary)
        scripts = np.zeros(vocab_size, np.uint8)
        scripts[words.ids] = words.classes
        is_candidate = self.scripts[:, scripts]
        scores = np.zeros(is_candidate.shape, np.float32)
        for word_ids, buckets in _hash_ngrams(words.vocabulary):
            for language in np.flatnonzero(is_candidate.any(axis=1)):
                scores[language] += (
                    np.bincount(word_ids, self.weights[language, buckets], vocab_size)
                    / _MAX_NGRAM_LENGTH
                )
        max_scores = scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        relative_scores = np.where(
            is_candidate,
            np.maximum(scores - max_scores, -_MAX_WORD_MARGIN),
            _EXCLUDED_SCORE,
        )
        is_known = is_candidate.any(axis=0)
        return relative_scores * is_known, is_known

    def describe(self, texts: pa.Array, penalty: float) -> Columns:
        words = _words(texts)
        scores, is_known = self.word_scores(words)
        labels = viterbi(scores, words.ids, words.bounds, self.prior, penalty)
        span_starts = run_starts(words.owners, labels)
        span_offsets = np.append(span_starts, len(labels))
        doc_indices = words.owners_at(span_starts)
        labels = labels[span_starts]

        span_scores = (
            np.add.reduceat(
                scores.take(words.ids, axis=1), span_starts, axis=1, dtype=float
            )
            + self.prior[:, None]
        )
        confidence = np.exp(
            span_scores[labels, np.arange(len(labels))]
            - np.logaddexp.reduce(span_scores, axis=0)
        )
        letters_per_word = _count_letters(words.vocabulary)
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (doc_indices, labels),
            sums(letters_per_word[words.ids], span_offsets),
        )
        np.add.at(
            weighted_counts,
            (doc_indices, labels),
            confidence * sums((letters_per_word * is_known)[words.ids], span_offsets),
        )

        top_labels = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED])
        has_letters = total_letters[doc_indices] > 0
        spans = build_struct_array(
            **words.spans(span_starts[has_letters], span_offsets[1:][has_letters] - 1),
            lang=names.take(labels[has_letters]),
        )
        return {
            "lang": names.take(
                np.where(total_letters > 0, top_labels, len(self.languages))
            ),
            "score": np.minimum(
                weighted_counts[np.arange(len(texts)), top_labels]
                / np.maximum(total_letters, 1),
                1,
            ),
            "spans": build_list_array(doc_indices[has_letters], len(texts), spans),
        }


def _count_letters(vocabulary: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(vocabulary)
    return sums((_LETTERS.classify(texts) > 0) & texts.begins_character, texts.bounds)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return each row's ``doc_id``, labelled ``spans``, dominant ``lang`` by letter count, and ``score``.

    The score, from 0 to 1, is that language's fraction of the letters weighted by label confidence;
    letters in a script that no language was trained on contribute nothing. Ties go to the language
    that sorts first. Null texts and texts without letters get ``und``, a score of 0 and no spans.
    Long texts are not truncated. Duplicate rows and null ids are preserved, and other columns are
    ignored.
    """
    slice_bytes = (
        SLICE_BYTES
        * _LANGUAGES_PER_FULL_SLICE
        // max(len(model.languages), _LANGUAGES_PER_FULL_SLICE)
    )

    def predict_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, slice_bytes):
            yield {
                "doc_id": batch["doc_id"],
                **model.describe(batch["text"], switch_penalty),
            }

    schema = "doc_id long, lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return map_batches(
        select_id_and_text(repartition_if_small(docs)), predict_batches, schema
    )


def fit_language_model(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on up to roughly ``examples_per_language`` rows per non-null ``lang``, sampled by id hash.

    Model size depends only on the number of languages. With no training examples, the model predicts ``und``.
    """
    labelled = select_id_and_text(
        repartition_if_small(docs), F.col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    counts_by_lang = dict(
        sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"'lang' has more than {MAX_LANGUAGES} values")
    counts_by_lang = counts_by_lang or {UNDETERMINED: 1}
    row_counts = np.array(list(counts_by_lang.values()))
    language_index = (
        F.array_position(F.lit(list(counts_by_lang)), F.col("lang")) - 1
    ).cast("int")
    sample_hash = F.pmod(
        F.xxhash64("doc_id"), F.get(F.lit(row_counts.tolist()), language_index)
    )
    examples = labelled.filter(sample_hash < examples_per_language).select(
        language_index.alias("language"), "text"
    )

    partial_counts = map_batches(
        examples, _count_features, "language int, feature int, count long"
    )
    table = partial_counts.groupBy("language", "feature").sum("count").toArrow()
    languages, features, totals = (column.to_numpy() for column in table.columns)
    counts = np.zeros(
        (len(counts_by_lang), _SCRIPT_CLASSES + 2**_BUCKET_BITS), np.float32
    )
    counts[languages, features] = totals
    script_freqs, ngram_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_SCRIPT_CLASSES])
    )
    weights = np.log(
        (1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / 2**_BUCKET_BITS
    )
    prior = np.log(row_counts / row_counts.sum()).astype(np.float32)
    return LanguageModel(
        list(counts_by_lang), prior, weights, script_freqs >= _MIN_SCRIPT_SHARE
    )


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Yield one partition's feature counts per language: words per script, followed by n-grams per bucket."""
    totals: dict[int, np.ndarray] = {}
    for batch in split_text_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            words = _words(batch["text"].filter(pc.equal(batch["language"], language)))
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            ngram_counts = (
                np.bincount(buckets, word_counts[word_ids], 2**_BUCKET_BITS)
                for word_ids, buckets in _hash_ngrams(words.vocabulary)
            )
            script_counts = np.bincount(words.classes, minlength=_SCRIPT_CLASSES)
            totals[language] = totals.get(language, 0) + np.concatenate(
                [script_counts, sum(ngram_counts)]
            ).astype(np.int64)
    for language, counts in totals.items():
        features = np.flatnonzero(counts)
        yield {
            "language": np.full(len(features), language),
            "feature": features,
            "count": counts[features],
        }
