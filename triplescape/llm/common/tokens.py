"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import math
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from triplescape.llm.common.arrays import sizes_to_offsets, concat_ranges, segment_sums
from triplescape.llm.common.words import EncodedWords
from triplescape.runtime.session import get_shuffle_partitions

_WORD_CACHE_SIZE = 600_000

# Preprocessing config of word-level BPE tokenizers. With these steps each word is tokenized independently,
# and a run of Latin-1 letters reaches the model as a single lowercased, byte-level encoded pre-token.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_LETTERS.lower()}]+")
_MARKER_TOKEN = re.compile(r"<\S+>")


class TokenEncoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    The tokenizer file is read on the driver and broadcast, so executors do not need access to it. The broadcast
    size depends only on the tokenizer, not on the data.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text("utf-8")}
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        # Workers reuse broadcast values across tasks, so the tokenizer and its word cache are reused too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _load(worker_state["definition"])
        ids, counts = worker_state["tokenizer"].encode(texts)
        return np.insert(ids, sizes_to_offsets(counts)[1:], self._end_id), counts + 1


def num_encoding_tasks(
    spark: SparkSession, text_bytes: int, min_task_bytes: int, max_task_bytes: int
) -> int:
    """Return the shuffle partition count, reduced if tasks would be too small or increased if too costly to retry."""
    if min_task_bytes < 1 or max_task_bytes < 1:
        raise ValueError("a task takes at least one byte of text")
    preferred_tasks = min(
        math.ceil(text_bytes / min_task_bytes), get_shuffle_partitions(spark)
    )
    return max(1, preferred_tasks, math.ceil(text_bytes / max_task_bytes))


def _load(tokenizer_json: str) -> _FullTextEncoder | _CachedWordEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_word_level = all(
        config.get(step) == expected for step, expected in _WORD_LEVEL_STEPS.items()
    )
    has_only_marker_tokens = all(
        _MARKER_TOKEN.fullmatch(token["content"]) for token in config["added_tokens"]
    )
    return (
        _CachedWordEncoder(tokenizer)
        if is_word_level and has_only_marker_tokens
        else _FullTextEncoder(tokenizer)
    )


class _FullTextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _concat_encodings(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        )


class _CachedWordEncoder(dict):
    """Encodes each distinct word once and caches the first words seen, which tend to include the frequent ones.

    Latin-1 alphabetic words that differ only in case or trailing punctuation share a cache entry.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__({"": b""})
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }

    def __missing__(self, part: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(part):
            ids = _encode_text(self._tokenizer, part)
        else:
            tokens = self._tokenize(
                part if part.isascii() else part.translate(self._spelling)
            )
            ids = array("i", [token.id for token in tokens]).tobytes()
        if len(self) < _WORD_CACHE_SIZE and len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        part_encodings = _concat_encodings(
            list(map(self.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False)))
        )
        ids, counts = _gather_token_ids(
            *part_encodings, parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        ids, counts = _gather_token_ids(ids, counts[::2] + counts[1::2], words.codes)
        return ids, segment_sums(counts, words.bounds)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split each word into its lowercased letters and its trailing punctuation.

    Words that are not Latin-1 letters followed by punctuation are returned unchanged, with an empty suffix.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return [
        pc.if_else(is_splittable, pc.utf8_lower(stems), words),
        pc.if_else(is_splittable, suffixes, ""),
    ]


def _gather_token_ids(
    ids: np.ndarray, counts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        ids[concat_ranges(sizes_to_offsets(counts)[indices], counts[indices])],
        counts[indices],
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _concat_encodings(encodings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(encodings), np.int32),
        np.fromiter(map(len, encodings), np.int64, len(encodings)) // 4,
    )
