"""An FM-index over an integer sequence, with searches vectorized across a batch of patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

from tarnflow.llm.arrays import lengths_to_offsets

_SUFFIX_SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in sorted order. The last symbol must be the only 0.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    bit_width = max(size, int(symbols.max())).bit_length()
    order = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        next_ranks = ranks.take(suffixes + prefix_length, mode="clip")
        keys, suffixes = _sort_by(
            ranks[suffixes] << bit_width | next_ranks, suffixes, bit_width
        )
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return order


def _sort_by(
    keys: np.ndarray, values: np.ndarray, bit_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``bit_width``-bit values by keys twice as wide. Several times faster if both pack into one int64."""
    if 3 * bit_width < 64:
        packed = np.sort(keys << bit_width | values)
        return packed >> bit_width, packed & ((1 << bit_width) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions along the branches in ``bits`` to the next level, where all zeros precede all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A pointerless wavelet tree stored level by level, partitioned on the least significant bit first.

    This puts the leaves in symbol order, so a root-to-leaf traversal yields the number of smaller
    symbols plus the rank of the symbol, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        max_symbol = int(symbols.max())
        symbols = symbols.astype(np.min_scalar_type(max_symbol))
        self._levels: list[_RankBitVector] = []
        for level in range(max_symbol.bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total number of smaller symbols plus the number of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            positions = bits.descend(
                positions,
                bits.at(positions) if symbols is None else symbols >> level & 1,
            )
        return positions


class FMIndex:
    """An index of positive ``symbols`` that stores their Burrows-Wheeler transform and every eighth suffix position."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, symbols.dtype.type(0))
        suffixes = suffix_array(symbols)
        is_sampled = suffixes & (_SUFFIX_SAMPLE_INTERVAL - 1) == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count of each pattern ``symbols[start:start + length]``.

        Uses backward search, stopping early for each pattern whose row range becomes empty.
        No symbol may exceed the largest indexed symbol.
        """
        row_ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - num_matched - 1]
            row_ranges[:, active] = self._preceding.sorted_rank(
                row_ranges[:, active], query_symbols
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions
