"""Vectorized word splitting and shingling for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
    rolling_hashes,
    segment_sums,
)

# Byte translation tables applied before splitting on ASCII whitespace. Non-ASCII bytes are always part of words.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWERCASE_TABLE
)

# Regex that matches the same words as splitting with no translation table or with LOWERCASE_TABLE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def _translate_bytes(texts: pa.Array, translation_table: bytes) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    return pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(translation_table)),
    )


def word_counts(texts: pa.Array) -> np.ndarray:
    word_lists = pc.ascii_split_whitespace(texts)
    return segment_sums(
        pc.binary_length(word_lists.flatten()).to_numpy() > 0,
        word_lists.offsets.to_numpy(),
    )


class EncodedWords:
    """The words of a batch of texts in order, dictionary-encoded as `codes` into a batch-local `vocabulary`.

    This allows per-word values to be computed once per distinct word.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None) -> None:
        word_lists = pc.ascii_split_whitespace(
            _translate_bytes(texts, translation_table) if translation_table else texts
        )
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_nonempty]
        self.bounds = sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike codes, hashes are stable across batches."""
        return string_hashes(self.vocabulary)[self.codes]


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class Shingles:
    """All `width`-word shingles of each text. If `short` is set, a shorter non-empty text forms a single shingle."""

    def __init__(self, words: EncodedWords, width: int, short: bool = True) -> None:
        self.words, self.width = words, width
        self.counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, int(short))
        )
        self.owners = parent_indices(self.counts)
        self.starts = concat_ranges(words.bounds[:-1], self.counts)
        self.lengths = np.repeat(np.minimum(words.counts, width), self.counts)

    def hashes(self) -> np.ndarray:
        return rolling_hashes(self.words.hashes(), self.starts, self.lengths)

    def keys(self) -> tuple[np.ndarray, int]:
        """Return the key `text_index * universe_size + id` of each shingle, along with `universe_size`.

        Ids are collision-free: two shingles have the same id if and only if their words are equal.
        """
        base = len(self.words.vocabulary) + 1
        digits = np.concatenate([self.words.codes + 1, np.zeros(self.width, np.int32)])
        ids = np.zeros(len(self.starts), np.int64)
        universe_size = 1
        for offset in range(self.width):
            ids, universe_size = _compact_ids_if_needed(ids, universe_size, base)
            ids = ids * base + digits[self.starts + offset] * (offset < self.lengths)
            universe_size = universe_size * base
        ids, universe_size = _compact_ids_if_needed(
            ids, universe_size, len(self.counts) + 1
        )
        return self.owners * universe_size + ids, universe_size

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle ids of each text, concatenated, and the number of ids per text."""
        keys, universe_size = self.keys()
        keys = sorted_distinct(keys)
        return keys % universe_size, np.diff(
            np.searchsorted(keys, np.arange(len(self.counts) + 1) * universe_size)
        )


def to_dense_ids(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Remap `ids` to consecutive integers from 0 and return them with an exclusive upper bound."""
    encoded = pa.array(ids).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary) + 1


def _compact_ids_if_needed(
    ids: np.ndarray, universe_size: int, factor: int
) -> tuple[np.ndarray, int]:
    return (ids, universe_size) if universe_size * factor < 2**63 else to_dense_ids(ids)
