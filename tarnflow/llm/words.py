"""Vectorised word tokenisation for batches of texts, with no per-word Python loop.

Words are dictionary-encoded as indices into the batch's vocabulary, so expensive operations run
once per distinct word and the results are then gathered by index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tarnflow.llm.arrays import lengths_to_offsets, parent_indices, run_starts

# Unicode has no letters, digits or spaces beyond its fourth plane.
_CLASSIFIED_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def begins_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the texts at ``text_indices``."""
        if not len(positions):
            return positions
        continuations = np.flatnonzero(~self.begins_character)
        starts = self.bounds[text_indices]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )


def decode(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


class Alphabet:
    """Classifies code points by the 1-based index of their first match in ``patterns``, or 0 if none matches."""

    def __init__(self, patterns: Sequence[str]):
        all_chars = (
            np.arange(_CLASSIFIED_CODE_POINTS, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        table = np.zeros(_CLASSIFIED_CODE_POINTS, np.uint8)
        for class_id, pattern in reversed(list(enumerate(patterns, 1))):
            for run in regex.finditer(f"(?V1){pattern}+", all_chars):
                table[run.start() : run.end()] = class_id
        self._starts = run_starts(table)
        self._classes = table[self._starts]
        self._of_byte = table[:256].tobytes()

    def classify(self, texts: TextBuffer) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(texts.data).translate(self._of_byte), np.uint8
        )
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        code_points = decode(texts.data[non_ascii])
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(
            self._classes[np.searchsorted(self._starts, code_points, "right") - 1],
            widths,
        )
        return classes

    def split(self, column: pa.Array, solitary: int | None = None) -> Words:
        """Split texts into runs of the same nonzero class. Each character of class ``solitary`` is its own word."""
        texts = TextBuffer.of(column)
        classes = self.classify(texts)
        is_boundary = classes != np.roll(classes, 1)
        if solitary is not None:
            is_boundary |= (classes == solitary) & texts.begins_character
        return Words.cut(texts, is_boundary, classes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. The words of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    texts: TextBuffer
    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    classes: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def cut(
        cls, texts: TextBuffer, is_boundary: np.ndarray, classes: np.ndarray
    ) -> Words:
        """Split before each byte flagged in ``is_boundary`` and between texts, dropping segments of class 0."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[texts.bounds] = True
        in_word = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            texts.data[in_word]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        offsets = np.searchsorted(starts, texts.bounds)
        vocabulary = encoded.dictionary.cast(pa.string())
        return cls(
            texts,
            vocabulary,
            encoded.indices.to_numpy(),
            offsets,
            classes[starts],
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.bounds)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def folded(self, normalise: Callable[[pa.Array], pa.Array] | None = None) -> Words:
        """Return a copy with the vocabulary normalised (lowercased by default) and duplicate entries merged."""
        encoded = (normalise or pc.utf8_lower)(self.vocabulary).dictionary_encode()
        return replace(
            self,
            vocabulary=encoded.dictionary,
            ids=encoded.indices.to_numpy()[self.ids],
        )

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert inclusive word ranges to ``start`` and ``end`` code point offsets within their texts."""
        byte_offsets = np.concatenate(
            [self.byte_starts[first_words], self.byte_ends[last_words]]
        )
        starts, ends = np.split(
            self.texts.code_points(
                byte_offsets, np.tile(self.owners_at(first_words), 2)
            ),
            2,
        )
        return {"start": starts, "end": ends}
