"""Cheap, noisy labelling functions (voters) for abusive text. Each voter either fires on a text or abstains."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplescape.llm.common.arrays import (
    mix64,
    parent_indices,
    search_sorted_indices,
    sorted_distinct,
)
from triplescape.llm.common.filters import BloomFilter
from triplescape.llm.common.words import EncodedWords, string_hashes

# Common abusive English terms by category. Voters for other languages and slang are mined from labelled documents.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron morons stupid".split(),
    "contempt": "clown clowns coward creep jerk loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth filthy parasites scum scumbag subhuman trash vermin vile".split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit shitty".split(),
}

# Regular expressions for abusive phrases and obfuscated spellings, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |an? )*(?:idiot|moron|loser|fool|stupid|ugly|worthless)",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) (?:you|yourself)|hope you die|go die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|1d[i1][o0]t|id1[o0]t|m0r[o0]n|stup1d)",
}

# Vote pattern counts are collected to the driver, so the number of possible patterns must stay bounded.
MAX_VOTERS = 20

_TYPOGRAPHIC_MARKS = "‘’‚“”„«»‹›¡¿…–—\u00a0"


class Terms:
    """The distinct words of each text, lower-cased, stripped of punctuation and hashed to 32-bit `codes`."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.codes = codes
        self.counts = counts
        self.owners = parent_indices(counts)

    @classmethod
    def of(cls, words: EncodedWords) -> Terms:
        codes = hash_terms(words.vocabulary).view(np.uint32)[words.codes]
        packed_pairs = sorted_distinct(parent_indices(words.counts) << 32 | codes)
        return cls(
            packed_pairs.astype(np.int32),
            np.bincount(packed_pairs >> 32, minlength=len(words.counts)),
        )

    def totals(self, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the distinct codes and, for each array in `values`, its sum over the texts containing each code."""
        encoded = pa.array(self.codes).dictionary_encode()
        return encoded.dictionary.to_numpy(), [
            np.bincount(encoded.indices, text_values[self.owners])
            for text_values in values
        ]

    def among(self, term_filter: BloomFilter) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and filter block of each term whose `mix64` hash matches `term_filter`."""
        hashes = mix64(self.codes)
        matches = term_filter.passing(hashes)
        return self.owners[matches], term_filter.block_of(hashes[matches])


def hash_terms(words: pa.Array) -> np.ndarray:
    return string_hashes(pc.utf8_lower(pc.utf8_trim(words, _TYPOGRAPHIC_MARKS))).astype(
        np.int32
    )


def hash_lexicons(lexicons: Mapping[str, Iterable[str]]) -> dict[str, np.ndarray]:
    return {
        name: hash_terms(pa.array(list(words), pa.string()))
        for name, words in lexicons.items()
    }


class Voters:
    """A set of labelling functions built from lexicons of term hashes and from regex patterns."""

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self.names = [*lexicons, *patterns]
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))
        self._terms = sorted_distinct(
            np.concatenate([np.empty(0, np.int32), *lexicons.values()])
        )
        self._term_votes = np.zeros(len(self._terms), np.int64)
        for voter, terms in enumerate(lexicons.values()):
            self._term_votes[search_sorted_indices(self._terms, terms)] |= 1 << voter

    def votes(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        """Return a bitmask for each text, with bit i set if voter i fires."""
        votes = np.zeros(len(texts), np.int64)
        matches = np.flatnonzero(
            pc.is_in(terms.codes, pa.array(self._terms)).to_numpy(zero_copy_only=False)
        )
        np.bitwise_or.at(
            votes,
            terms.owners[matches],
            self._term_votes[search_sorted_indices(self._terms, terms.codes[matches])],
        )
        for voter, pattern in self._patterns.items():
            votes[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << voter)
        return votes
