"""MinHash signatures of shingle sets, banded for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from triplescape.llm.common.arrays import sizes_to_offsets, mix64
from triplescape.llm.common.collisions import Signatures
from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.common.words import LOWERCASE_TABLE, Shingles, EncodedWords


@dataclass(frozen=True)
class MinHashLSH:
    """MinHash LSH with `bands` * `rows` hash values. Two texts collide if all values in any one band match."""

    shingle_words: int
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: JaccardSimilarity, recall: float, max_hashes: int
    ) -> MinHashLSH:
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (lsh := cls(similarity.shingle_words, bands, rows)).recall(
                    similarity.threshold
                ) >= recall:
                    return lsh
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity.threshold}"
        )

    def recall(self, jaccard: float) -> float:
        return 1 - math.pow(1 - jaccard**self.rows, self.bands)

    def signatures(self, texts: pa.Array) -> Signatures:
        return Signatures(
            self.keys(EncodedWords(texts, LOWERCASE_TABLE)).ravel(),
            np.repeat(np.arange(len(texts)), self.bands),
        )

    def keys(self, words: EncodedWords) -> np.ndarray:
        """Return one bucket key per text and band. All texts without words get the same keys."""
        shingles = Shingles(words, self.shingle_words)
        nonempty_indices = np.flatnonzero(words.counts)
        shingle_hashes = shingles.hashes().astype(np.uint32)
        starts = sizes_to_offsets(shingles.counts)[nonempty_indices]
        seeds = (
            mix64(np.arange(2 * self.bands * self.rows))
            .astype(np.uint32)
            .reshape(self.bands, self.rows, 2)
        )
        keys = np.empty((self.bands, len(words.counts)), np.uint64)
        permuted = np.empty_like(shingle_hashes)
        for band, permutations in enumerate(seeds):
            keys[band] = band << 32
            for mask, multiplier in permutations:
                np.multiply(
                    np.bitwise_xor(shingle_hashes, mask, out=permuted),
                    multiplier | 1,
                    out=permuted,
                )
                keys[band, nonempty_indices] = mix64(
                    keys[band, nonempty_indices] ^ np.minimum.reduceat(permuted, starts)
                )
        return keys.T
