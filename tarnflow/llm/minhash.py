"""Word shingling, MinHash signatures, and exact and approximate comparison of a block of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tarnflow.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
)
from tarnflow.llm.words import Words

SIGNATURE_TYPE = np.dtype("<u2")

_MIN_BAND_AGREEMENT = 0.3
_MAX_BAND_SIZE = 8
_VALUES_PER_STEP = 16
_SHINGLES_IN_CACHE = 2**16


def _shingle_words(
    values: np.ndarray, words: Words, shingle_size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the shingles as one column of ``values`` per word position, and each text's offsets into them.

    A text shorter than ``shingle_size`` words gets one zero-padded shingle, so ``values`` must be non-zero.
    """
    lengths = np.maximum(words.counts, shingle_size)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], words.counts)] = values
    starts = concat_ranges(offsets[:-1], lengths - shingle_size + 1)
    return (padded[i:][starts] for i in range(shingle_size)), lengths_to_offsets(
        lengths - shingle_size + 1
    )


def shingle_hashes(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes that are stable across batches, and each text's offsets into them."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    columns, offsets = _shingle_words(word_hashes[words.ids], words, shingle_size)
    hashes = next(columns)
    for column in columns:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column
    return mix64(hashes), offsets


def compute_signatures(words: Words, shingle_size: int, num_hashes: int) -> np.ndarray:
    """Compute each text's MinHash signature, with one 16-bit value for each of ``num_hashes`` hash functions."""
    hashes, offsets = shingle_hashes(words, shingle_size)
    hashes = hashes.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((num_hashes, len(offsets) - 1), np.uint32)
    for first, end in pairwise(
        [*run_starts(offsets[:-1] // _SHINGLES_IN_CACHE), len(offsets) - 1]
    ):
        chunk = hashes[offsets[first] : offsets[end]]
        starts = offsets[first:end] - offsets[first]
        permuted = np.empty_like(chunk)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=permuted), starts, out=row[first:end]
            )
    return np.ascontiguousarray(
        mix64(min_hashes.T.astype(np.uint64)).astype(SIGNATURE_TYPE)
    )


def exact_similarities(
    words: Words, shingle_size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each text pair ``(left[i], right[i])``. ``left`` must be sorted ascending.

    Shingles are compared word for word, not by hash.
    """
    columns, offsets = _shingle_words(words.ids + 1, words, shingle_size)
    encoded = binary_rows(np.stack(list(columns), axis=1)).dictionary_encode()
    doc_indices, shingles = distinct_pairs(
        parent_indices(offsets), encoded.indices.to_numpy()
    )
    sizes = np.bincount(doc_indices)
    starts = lengths_to_offsets(sizes)
    intersection_sizes = np.zeros(len(left), np.int64)
    in_left = np.zeros(len(encoded.dictionary), bool)
    for first, end in pairwise([*run_starts(left), len(left)]):
        left_shingles = shingles[starts[left[first]] : starts[left[first] + 1]]
        right_docs = right[first:end]
        in_left[left_shingles] = True
        is_shared = in_left[
            shingles[concat_ranges(starts[right_docs], sizes[right_docs])]
        ]
        intersection_sizes[first:end] = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[right_docs])[:-1], dtype=np.int64
        )
        in_left[left_shingles] = False
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """View a contiguous matrix as a fixed-size binary array with one value per row."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(binary_type, len(matrix), [None, pa.py_buffer(matrix)])


@dataclass(frozen=True)
class CandidateFilter:
    """A filter that selects the signature pairs that may belong to similar texts.

    A pair must match on at least one full LSH band. Its values are then compared incrementally, and
    it is pruned as soon as too few have matched. See Satuluri and Parthasarathy, "Bayesian Locality
    Sensitive Hashing for Fast Similarity Search" (2012).
    """

    bands: int
    band_values: int
    least_matches: tuple[int, ...]

    @classmethod
    def design(cls, threshold: float, tolerance: float) -> CandidateFilter:
        """Choose bands with a false negative rate below ``tolerance`` at ``threshold``, and the pruning cutoffs."""
        if not (0 < threshold <= 1 and 0 < tolerance < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the tolerance in (0, 1)"
            )
        threshold = min(threshold, 0.99)
        band_size = min(
            max(1, int(math.log(_MIN_BAND_AGREEMENT, threshold))), _MAX_BAND_SIZE
        )
        num_bands = math.ceil(math.log(tolerance, 1 - threshold**band_size))
        steps = [
            *range(_VALUES_PER_STEP, num_bands * band_size, _VALUES_PER_STEP),
            num_bands * band_size,
        ]
        cutoffs = (
            sum(
                posterior < tolerance
                for posterior in compute_posteriors(num_compared, threshold)[:-1]
            )
            for num_compared in steps
        )
        return cls(num_bands, band_size, tuple(cutoffs))

    @property
    def size(self) -> int:
        return self.bands * self.band_values

    def pairs(
        self, signatures: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs of ``signatures`` that are set in the square ``pair_mask`` and pass the filter."""
        bands = (
            binary_rows(signatures.reshape(-1, self.band_values))
            .dictionary_encode()
            .indices.to_numpy()
        )
        collisions = np.zeros_like(pair_mask)
        for band in np.ascontiguousarray(bands.reshape(-1, self.bands).T):
            collisions |= band[:, None] == band
        left, right = np.nonzero(collisions & pair_mask)
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            values = signatures[
                :, step * _VALUES_PER_STEP : (step + 1) * _VALUES_PER_STEP
            ]
            matches += (values[left] == values[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def compute_posteriors(num_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= ``threshold``) given 0, 1, ... matches among ``num_compared`` signature values.

    Under a uniform prior, this is the upper tail of a beta distribution, which equals a binomial CDF.
    """
    trials = num_compared + 1

    def binomial_pmf(k: int) -> float:
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return math.exp(
            log_coefficient
            + k * math.log(threshold)
            + (trials - k) * math.log1p(-threshold)
        )

    return list(accumulate(map(binomial_pmf, range(trials))))
