"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarnflow.llm.arrays import build_list_array, run_starts
from tarnflow.llm.batches import Batches, Columns, map_batches, split_text_batches
from tarnflow.llm.words import Alphabet, TextBuffer

_NOT_SPACE = Alphabet([r"[^ \t\r\n]"])
_SPACING_PROBE = " It's  one\ttest, \r\nof 12 words.\n\n(Or not) "
_MAX_CACHE_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**16
_ID_LIST_TYPE = pa.list_(pa.int32())
_LATIN_1 = bytes([*range(0x21, 0x7F), *range(0xA1, 0x100)]).decode("latin-1")

# Normalizers that process each printable Latin-1 character independently.
_PER_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> Encoding:
        """Load a tokenizer file. Only the driver needs the file, since its contents are sent to the tasks."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its flattened token ids and the offsets that delimit each document."""
        tokenizer = _load_tokenizer(self.definition)
        encoder = (
            _WordEncoder(tokenizer)
            if _ignores_whitespace(tokenizer)
            else _TextEncoder(tokenizer)
        )
        for batch in split_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer for one task. Disable its word cache, which the library retains after the tokenizer is freed."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a sample text word by word gives the same ids as encoding it whole."""
    by_word = tokenizer.encode(
        _SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
    )
    return by_word.ids == tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        ids = pa.array(ids_per_text, _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class _TokenCache:
    """A cache of token ids by string, cleared when it exceeds its size limit.

    It holds no reference to its encoder, which avoids a cycle so both are freed as soon as the encoder is done.
    """

    def __init__(self) -> None:
        self._forget()

    def ids_of(
        self, unique_strings: pa.Array, tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each string's token ids. Misses are tokenized in chunks, as each token uses hundreds of bytes."""
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = self._entries(unique_strings)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        uncached = unique_strings.take(miss_indices)
        chunks = pairwise(
            [
                *run_starts(TextBuffer.of(uncached).bounds[:-1] // _BYTES_PER_CALL),
                len(uncached),
            ]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, *(tokenize(uncached[start:end]) for start, end in chunks)]
        )
        return self._ids.take(cache_indices)

    def _entries(self, unique_strings: pa.Array) -> np.ndarray:
        """Return each string's cache index, or -1. The hash table is built on the small input, not the whole cache."""
        input_indices = pc.index_in(self._known, unique_strings)
        cache_indices = np.full(len(unique_strings), -1, np.int32)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        return cache_indices

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)


class _WordEncoder:
    """Encodes each distinct word once and reuses its token ids for repeated occurrences."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._shortcut = _Latin1Encoder.if_exact_for(tokenizer)
        self._words = _TokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _NOT_SPACE.split(texts)
        ids = self._words.ids_of(words.vocabulary, self._encode_new).take(words.ids)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if not self._shortcut:
            return self._encode_any(words)
        use_fast_path = self._shortcut.accepts(words)
        fast_idx = np.flatnonzero(use_fast_path)
        slow_idx = np.flatnonzero(~use_fast_path)
        ids = pa.concat_arrays(
            [
                self._shortcut.encode(words.take(fast_idx)),
                self._encode_any(words.take(slow_idx)),
            ]
        )
        return ids.take(np.argsort(np.concatenate([fast_idx, slow_idx]), kind="stable"))

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return build_list_array(
            np.array(encoded.word_ids, np.int64),
            len(words),
            pa.array(encoded.ids, pa.int32()),
        )


class _Latin1Encoder:
    """A fast path that preprocesses printable Latin-1 words in bulk and calls the tokenizer's model directly.

    The library spends most of its time tracking offsets through its normalizer and pre-tokenizer. For
    these characters, normalization is a per-character mapping and pre-tokenization is just a regex.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        self._model = tokenizer.model
        self._pattern = regex.compile(f" |{pattern}")
        self._reserved = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        normalized = tokenizer.normalizer.normalize_str(_LATIN_1)
        self._normal = bytes.maketrans(
            _LATIN_1.encode("latin-1"), normalized.encode("latin-1")
        )
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = str.maketrans(
            {char: to_byte_level(char)[0][0] for char in _LATIN_1}
            | {" ": "", "\n": "\n"}
        )
        self._parts = _TokenCache()

    @classmethod
    def if_exact_for(cls, tokenizer: Tokenizer) -> _Latin1Encoder | None:
        configs = [
            step and json.loads(step.__getstate__())
            for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        ]
        match configs:
            case [
                {"normalizers": [*normalizers]},
                {
                    "pretokenizers": [
                        {
                            "type": "Split",
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
            ] if all(
                normalizer in _PER_CHARACTER_NORMALIZERS for normalizer in normalizers
            ):
                if not any(
                    token.normalized
                    for token in tokenizer.get_added_tokens_decoder().values()
                ):
                    return cls(tokenizer, pattern)
        return None

    def accepts(self, words: pa.Array) -> np.ndarray:
        is_latin_1 = np.asarray(pc.match_substring_regex(words, "^[!-~¡-ÿ]+$"))
        return is_latin_1 & ~np.any(
            [pc.match_substring(words, token) for token in self._reserved], axis=0
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Word boundaries are marked by a leading space, which produces no tokens."""
        normalized = (
            _join_strings(words, " ")
            .encode("latin-1")
            .translate(self._normal)
            .decode("latin-1")
        )
        pre_tokens = pa.array(self._pattern.findall(normalized), pa.string())
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._parts.ids_of(dict_encoded.dictionary, self._tokenize).take(
            dict_encoded.indices
        )
        word_offsets = np.append(
            np.flatnonzero(pc.equal(pre_tokens, " ")), len(pre_tokens)
        )
        return build_id_lists(ids.values, ids.offsets.to_numpy()[word_offsets])

    def _tokenize(self, pre_tokens: pa.Array) -> pa.ListArray:
        byte_level_strings = (
            _join_strings(pre_tokens, "\n").translate(self._spelling).split("\n")[1:]
        )
        tokens, offsets = [], [0]
        for subwords in map(self._model.tokenize, byte_level_strings):
            tokens += subwords
            offsets.append(len(tokens))
        return build_id_lists(
            np.fromiter(map(attrgetter("id"), tokens), np.int32, len(tokens)),
            np.array(offsets),
        )


def _join_strings(strings: pa.Array, separator: str) -> str:
    """Concatenate ``strings``, prefixing each with ``separator``."""
    return (
        TextBuffer.of(pc.binary_join_element_wise("", strings, separator))
        .data.tobytes()
        .decode()
    )


def build_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<u4")
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_numpy().tolist())
            ]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "ids_crc32": checksums,
            }

    return map_batches(
        df, process_partition, f"{df.drop('ids').schema.toDDL()}, ids_crc32 long"
    )
