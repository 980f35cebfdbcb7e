"""Counts and ratios for text quality filtering, applicable to any language with space-delimited words."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    parent_indices,
    search_sorted_indices,
    run_start_mask,
    sorted_distinct,
    segment_sums,
)
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns
from triplescape.llm.common.corpus import doc_key, select_texts
from triplescape.llm.common.words import Shingles, EncodedWords, to_utf8_buffer

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
# Words this short are mostly function words, so their frequency is a proxy that avoids needing a stop word list.
SHORT_WORD_CHARS = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_upper_words",
    "n_short_words",
    "n_alphabetic_words",
    "n_doubled_words",
)

RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper_words", "n_words"),
    "short_share": ("n_short_words", "n_words"),
    "alphabetic_share": ("n_alphabetic_words", "n_words"),
    "doubled_share": ("n_doubled_words", "n_words"),
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return (doc_id, doc_key, *COUNT_COLUMNS), computed over the full text of each document.

    Words are split on ASCII whitespace; a null text has no words. `word_chars` counts the code points in words.
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any trigram that occurs more than once in the text. `n_doubled_words` counts the words that equal
    the preceding word.
    """
    return add_batch_columns(
        select_texts(documents, doc_key()),
        text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )


def ratio_sql(name: str) -> str:
    return "{} / greatest({}, 1)".format(*RATIOS[name])


def ratio_matrix(
    counts: ColumnBatch | pa.RecordBatch | pa.Table, names: Iterable[str]
) -> np.ndarray:
    column_pairs = (RATIOS[name] for name in names)
    return np.column_stack(
        [
            np.asarray(counts[numerator]) / np.maximum(counts[denominator], 1)
            for numerator, denominator in column_pairs
        ]
    )


def feature_vector(expressions: Iterable[str]) -> Column:
    return F.array(
        *(F.expr(f"double({expression})") for expression in expressions)
    ).alias("features")


def feature_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def text_counts(batch: pa.RecordBatch) -> ColumnBatch:
    words = EncodedWords(batch["text"])
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_alphabetic = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    word_stats = {
        "word_chars": lengths,
        "n_symbols": _count_characters(vocabulary, SYMBOLS),
        "n_punctuation": _count_characters(vocabulary, string.punctuation),
        "n_upper_words": pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
        & (lengths > 1),
        "n_short_words": is_alphabetic & (lengths <= SHORT_WORD_CHARS),
        "n_alphabetic_words": is_alphabetic,
    }
    is_doubled = ~run_start_mask(words.codes) & ~run_start_mask(
        parent_indices(words.counts)
    )
    return {
        **{
            name: segment_sums(values[words.codes], words.bounds)
            for name, values in word_stats.items()
        },
        **_line_counts(batch["text"]),
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": segment_sums(is_doubled, words.bounds),
    }


def _count_characters(strings: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = to_utf8_buffer(strings)
    lookup_table = bytes(chr(byte) in ascii_characters for byte in range(256))
    return segment_sums(np.frombuffer(data.translate(lookup_table), np.uint8), offsets)


def _line_counts(texts: pa.Array) -> ColumnBatch:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    text_indices = parent_indices(np.diff(line_lists.offsets.to_numpy()))
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[codes]
    distinct_keys = sorted_distinct(
        text_indices[is_nonblank] << 32 | codes[is_nonblank]
    )
    counts = np.bincount(text_indices[is_nonblank], minlength=len(texts))
    return {
        "n_lines": counts,
        "n_dup_lines": counts - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    windows = Shingles(words, REPEAT_WINDOW_WORDS, short=False)
    keys, _ = windows.keys()
    sorted_keys = np.sort(keys)
    repeated_starts = windows.starts[
        search_sorted_indices(
            sorted_distinct(sorted_keys[~run_start_mask(sorted_keys)]), keys
        )
        >= 0
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.bounds)
