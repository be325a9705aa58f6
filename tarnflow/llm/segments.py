"""Find maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int
    """Index of the nearest preceding candidate with a smaller ``total_before``, or -1 if there is none."""


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as ``(start, end, score)``, in linear time.

    Equivalent to selecting the highest-scoring segment and recursing on either side of it. See Ruzzo
    and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999).
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.total_before < total_before:
                if previous.total_after >= total:
                    break
                start = previous.start
                total_before = previous.total_before
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total, previous_index)
        )
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model that expects ``rate * n * exp(-decay * s)`` segments scoring above ``s`` in ``n`` words.

    The maximum score follows a Gumbel distribution (Karlin and Altschul, 1990), so longer texts need
    higher scores to reach the same significance.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_words: int, n_segments: int, total_score: float) -> ExtremeValueLaw:
        """Fit to background text, smoothing with one pseudo-segment of score 1, as exact log-odds would give."""
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given the word count of its text."""
        log_expected = np.log(self.rate * word_counts) - self.decay * scores
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
