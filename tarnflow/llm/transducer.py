"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

Byte-pair encoding appears to need global context, but a token sequence is the encoding of its text if
and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). The input read so far therefore reduces to a bounded state: for each suffix
that may still extend into a token, the preceding token and the token count up to that point. A
transition consumes one character and is annotated with the net number of tokens emitted.

The state space is finite but huge, and a text visits only a small part of it. As in regular expression
engines, transitions are therefore compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor

from tarnflow.llm.arrays import lengths_to_offsets, run_starts, sums
from tarnflow.llm.words import Alphabet, TextBuffer, Words, decode

# SentencePiece's space marker, which it also prepends to every non-empty text.
SPACE = "▁"

State = tuple[tuple[str, str, int], ...]
"""Active suffixes, longest first, as (suffix, preceding token, token count at its start minus the current count)."""

INITIAL_STATE: State = (("", "", 0),)

_PROBE_TEXTS = [
    "a",
    "  two  spaces \n\tand lines ",
    "ﬁ Ａ é \U0001f9ff中 1234",
    "unbelievably <s> tokenized",
]
_MOST_STATES = 250_000
# An odd number larger than any code point, so that keys are well distributed in a hash table.
_NUM_CODE_POINTS = 0x110003
_SEGMENT_LENGTH = 4096
_MAX_LOCKSTEP_LENGTH = 32

# Character classes: 1 only occurs at the start of a piece, 2 can merge at any position, and 3 never merges.
_SOLITARY = 3


@dataclass(frozen=True)
class Vocabulary:
    """Piece scores, and the character classes that determine which adjacent characters can merge."""

    scores: dict[str, float]
    alphabet: Alphabet

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a BPE model with byte fallback and no normalisation. Raise ``ValueError`` for any other model."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        vocabulary = cls.of(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in piece_ids
            }
        )
        transducer = Transducer(vocabulary)
        if any(
            transducer.run(INITIAL_STATE, SPACE + probe)[1] != len(model.encode(probe))
            for probe in _PROBE_TEXTS
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        return vocabulary

    @classmethod
    def of(cls, scores: dict[str, float]) -> Vocabulary:
        mergeable = {
            character for piece in scores if len(piece) > 1 for character in piece
        }
        if not mergeable <= scores.keys():
            raise ValueError("every character of a piece must be a piece itself")
        spaces = f" {SPACE}"
        only_leading_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        leading = f"[{spaces}]" if only_leading_spaces else r"[^\s\S]"
        return cls(
            scores,
            Alphabet(
                [
                    leading,
                    f"[{spaces}{regex.escape(''.join(sorted(mergeable)))}]",
                    r"[\s\S]",
                ]
            ),
        )

    def segments(self, column: pa.Array) -> Words:
        """Split texts at boundaries that no piece can span, where every state is equivalent to the initial state."""
        texts = TextBuffer.of(column)
        classes = self.alphabet.classify(texts)
        prev_classes = np.roll(classes, 1)
        is_boundary = (classes < prev_classes) | (
            (classes == _SOLITARY) & texts.begins_character
        )
        return Words.cut(texts, is_boundary, classes)


class StateMap(NamedTuple):
    """The effect of a text chunk on any state: consume ``head``, emit ``count`` more tokens and end in ``exit``.

    ``head`` is the text up to the first segment boundary, where all states converge. If the chunk
    has no boundary, ``head`` is the entire chunk and ``exit`` is None.
    """

    head: str
    count: int
    exit: State | None


class _MergeStage(NamedTuple):
    """A partially merged token: its first and last parts, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class _TransitionTable(dict):
    """Lazy mapping from (state ID, code point) to (next state ID, tokens emitted), each packed into one integer."""

    def __init__(self, compile_transition: Callable[[int, str], int]):
        self._compile = compile_transition

    def __missing__(self, key: int) -> int:
        state_id, code_point = divmod(key, _NUM_CODE_POINTS)
        return self.setdefault(key, self._compile(state_id, chr(code_point)))


def _unpack_transition[T: (int, np.ndarray)](transition: T) -> tuple[T, T]:
    return transition >> 16, (transition & 0xFFFF) - 2**15


class Transducer:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._scores = vocabulary.scores
        self._growing = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._stages: dict[str, list[_MergeStage]] = {}
        self._forget()

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` from ``state`` and return the final state and the number of tokens emitted."""
        count = 0
        for start in range(0, len(text), _SEGMENT_LENGTH):
            if len(self._states) > _MOST_STATES:
                self._forget()
            state_id = self._number(state)
            for character in text[start : start + _SEGMENT_LENGTH].replace(" ", SPACE):
                key = state_id * _NUM_CODE_POINTS + ord(character)
                state_id, emitted = _unpack_transition(self._transitions[key])
                count += emitted
            state = self._states[state_id]
        return state, count

    def state_maps(self, chunks: pa.Array) -> list[StateMap]:
        """Return each chunk's state map. Segments start from the initial state, so each distinct one runs only once."""
        segments = self._vocabulary.segments(chunks)
        segment_texts = segments.vocabulary.to_pylist()
        emitted = self._run_from_blank(segments.vocabulary)[segments.ids]

        def build_state_map(start: int, end: int, total: int) -> StateMap:
            if end - start < 2:
                return StateMap(
                    segment_texts[segments.ids[start]] if end > start else "", 0, None
                )
            first = segment_texts[segments.ids[start]]
            last = segment_texts[segments.ids[end - 1]]
            return StateMap(
                first, int(total - emitted[start]), self.run(INITIAL_STATE, last)[0]
            )

        return list(
            map(
                build_state_map,
                segments.bounds,
                segments.bounds[1:],
                sums(emitted, segments.bounds),
            )
        )

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. This operation is associative."""
        if first.exit is None:
            return StateMap(first.head + second.head, second.count, second.exit)
        state, emitted = self.run(first.exit, second.head)
        return StateMap(
            first.head, first.count + emitted + second.count, second.exit or state
        )

    def tokens(self, text: StateMap) -> int:
        """Return the token count of a complete text, given its state map."""
        return (
            self.run(INITIAL_STATE, SPACE + text.head)[1] + text.count
            if text.head
            else 0
        )

    def _run_from_blank(self, segments: pa.Array) -> np.ndarray:
        """Count tokens per segment. Short segments advance in lockstep, with one lookup per distinct transition."""
        code_points = decode(
            TextBuffer.of(pc.replace_substring(segments, " ", SPACE)).data
        )
        lengths = pc.utf8_length(segments).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        counts = np.zeros(len(lengths), np.int64)
        for long_index in np.flatnonzero(lengths > _MAX_LOCKSTEP_LENGTH):
            counts[long_index] = self.run(INITIAL_STATE, segments[long_index].as_py())[
                1
            ]
        short_indices = np.flatnonzero(lengths <= _MAX_LOCKSTEP_LENGTH)
        for active in np.split(
            short_indices, run_starts(starts[short_indices] // _MOST_STATES)[1:]
        ):
            if len(self._states) > _MOST_STATES:
                self._forget()
            state_ids = np.full(len(active), self._number(INITIAL_STATE))
            for step in range(lengths[active].max(initial=0)):
                active, state_ids = (
                    array[lengths[active] > step] for array in (active, state_ids)
                )
                keys = pa.array(
                    state_ids * _NUM_CODE_POINTS + code_points[starts[active] + step]
                ).dictionary_encode()
                packed = np.fromiter(
                    map(
                        self._transitions.__getitem__,
                        keys.dictionary.to_numpy().tolist(),
                    ),
                    np.int64,
                )
                state_ids, emitted = _unpack_transition(packed[keys.indices.to_numpy()])
                counts[active] += emitted
        return counts

    def _compile(self, state_id: int, character: str) -> int:
        if character in self._scores:
            suffixes = [
                (suffix + character, before, delta)
                for suffix, before, delta in self._states[state_id]
            ]
            # Exactly one suffix is the new last token, so the shortest needs no check.
            for token, before, delta in suffixes:
                if (
                    token == character
                    or token in self._scores
                    and self._fit(before, token)
                ):
                    break
            emitted = delta + 1
            active = [
                (suffix, before, delta - emitted)
                for suffix, before, delta in suffixes
                if suffix in self._growing
            ]
            state = (*map(self._endings.setdefault, active, active), ("", token, 0))
        else:
            state, emitted = INITIAL_STATE, len(character.encode())
        return self._number(state) << 16 | emitted + 2**15

    def _fit(self, before: str, token: str) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Their internal merges are interleaved by highest score, with ties going to the leftmost. No
        merge across the token boundary may take priority over them.
        """
        left_stages = self._stages_of(before)
        right_stages = self._stages_of(token)
        if not before or right_stages[-1].first != token:
            return right_stages[-1].first == token
        left_index = right_index = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > -math.inf:
                left_index += 1
            else:
                return True

    def _stages_of(self, token: str) -> list[_MergeStage]:
        """Return a token's BPE stages, merging the top-scoring pair (leftmost on ties) until no pair forms a piece."""
        if token not in self._stages:
            parts = list(token) or [""]
            stages = self._stages.setdefault(token, [])
            while not stages or stages[-1].next_score > -math.inf:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                stages.append(
                    _MergeStage(parts[0], parts[-1], max(scores, default=-math.inf))
                )
                if scores:
                    merge_index = scores.index(stages[-1].next_score)
                    parts[merge_index] += parts.pop(merge_index + 1)
        return self._stages[token]

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        """Clear the cached states and transitions to bound memory use. They are recompiled on demand."""
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._transitions = _TransitionTable(self._compile)
        self._endings: dict[tuple, tuple] = {}


def prefix_scan[T](items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan with the Ladner-Fischer algorithm (linear work, logarithmic depth)."""
    if len(items) < 2:
        return list(items)
    scanned = list(items)
    scanned[1::2] = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    scanned[2::2] = map(combine, scanned[1::2], items[2::2])
    return scanned
