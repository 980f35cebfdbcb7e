"""Exact Jaccard verification of candidate pairs within blocks of texts co-located by Spark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
)
from triplescape.llm.common.batches import ColumnBatch, align_batches_by_key
from triplescape.llm.common.components import local_components
from triplescape.llm.common.words import (
    LOWERCASE_TABLE,
    Shingles,
    EncodedWords,
    to_dense_ids,
)

# Approximate number of candidate pairs generated per batch.
_PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of word shingles have a Jaccard index of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms
    a single shingle; a text with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def verified_links(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[ColumnBatch]:
    """Yield a spanning forest (src, dst) of `verified_pairs`, which preserves connectivity with far fewer rows."""
    for pairs in verified_pairs(batches, similarity):
        nodes, roots = local_components(pairs["src"], pairs["dst"])
        yield {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}


def verified_pairs(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[ColumnBatch]:
    """Yield edges (src, dst, jaccard) between components that contain similar texts.

    Input rows are (block, is_left, node, component, buckets, text), grouped by block. A left and a right row in the
    same block are compared if they share a bucket and belong to different components.

    A shingle unique to one text in the batch cannot be part of any intersection. At threshold t, two similar texts
    have at most (1 - t) / t unique shingles in total per shared shingle, so pairs in which both texts use more than
    half of that budget are pruned. This handles a block of pages that share a template but differ in content in
    linear time.
    """
    numerator, denominator = similarity.ratio
    for batch in align_batches_by_key(batches, "block"):
        _, first_rows, text_indices = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        components = batch["component"].to_numpy()[first_rows]
        shingle_sets = _ShingleSets(
            Shingles(
                EncodedWords(batch["text"].take(first_rows), LOWERCASE_TABLE),
                similarity.shingle_words,
            )
        )
        is_distinctive = (
            2 * numerator * (shingle_sets.sizes - shingle_sets.sharable)
            > (denominator - numerator) * shingle_sets.sharable
        )
        for pairs in _iter_candidate_pairs(batch, text_indices, is_distinctive):
            max_intersection = shingle_sets.sharable[pairs].min(axis=0)
            can_match = denominator * max_intersection >= numerator * (
                shingle_sets.sizes[pairs].sum(axis=0) - max_intersection
            )
            pairs = pairs[:, can_match & (components[pairs[0]] != components[pairs[1]])]
            intersection_sizes = shingle_sets.overlaps(*pairs)
            union_sizes = shingle_sets.sizes[pairs].sum(axis=0) - intersection_sizes
            is_similar = denominator * intersection_sizes >= numerator * union_sizes
            src, dst = components[pairs[:, is_similar]]
            yield {
                "src": src,
                "dst": dst,
                "jaccard": intersection_sizes[is_similar] / union_sizes[is_similar],
            }


def _iter_candidate_pairs(
    batch: pa.RecordBatch, text_indices: np.ndarray, is_distinctive: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of text index pairs that share a bucket, each sorted by the left index.

    Pairs in which both texts are flagged by `is_distinctive` (too many unique shingles) are skipped.
    """
    buckets, sizes = flatten_list_array(batch["buckets"])
    row_indices = parent_indices(sizes)
    # The low bit sorts distinctive texts last in each bucket, so the search range of a distinctive text excludes them.
    keys = (
        mix64(batch["block"].to_numpy())[row_indices] + buckets.view(np.uint64)
    ) << 1 | is_distinctive[text_indices[row_indices]]
    is_left = batch["is_left"].to_numpy(zero_copy_only=False)[row_indices]
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(~is_left)
    right_indices = right_indices[np.argsort(keys[right_indices])]
    starts = np.searchsorted(keys[right_indices], keys[left_indices] >> 1 << 1)
    counts = (
        np.searchsorted(keys[right_indices], keys[left_indices] ^ 1, "right") - starts
    )
    left_texts = text_indices[row_indices[left_indices]]
    right_texts = text_indices[row_indices[right_indices]]
    for chunk in _iter_run_slices(sizes_to_offsets(counts)[:-1] // _PAIR_BATCH_SIZE):
        matched_texts = right_texts[concat_ranges(starts[chunk], counts[chunk])]
        pairs = sorted_distinct(
            np.repeat(left_texts[chunk], counts[chunk]) * len(text_indices)
            + matched_texts
        )
        yield np.stack(np.divmod(pairs, len(text_indices)))


def _iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    )


class _ShingleSets:
    """Shingle sets for a batch of texts. Every set must be non-empty.

    `sharable` holds the number of shingles in each text that also occur in another text of the batch.
    """

    def __init__(self, shingles: Shingles) -> None:
        ids, self.sizes = shingles.sets()
        self._ids, universe_size = to_dense_ids(ids)
        self._bounds = sizes_to_offsets(self.sizes)
        self._marked = np.zeros(universe_size, bool)
        self.sharable = np.add.reduceat(
            (np.bincount(self._ids) > 1)[self._ids], self._bounds[:-1], dtype=np.int64
        )

    def overlaps(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        intersection_sizes = np.empty(len(left_indices), np.int64)
        for run in _iter_run_slices(left_indices):
            left_index = left_indices[run.start]
            right_sizes = self.sizes[right_indices[run]]
            left_shingle_ids = self._ids[
                self._bounds[left_index] : self._bounds[left_index + 1]
            ]
            self._marked[left_shingle_ids] = True
            is_shared = self._marked[
                self._ids[concat_ranges(self._bounds[right_indices[run]], right_sizes)]
            ]
            intersection_sizes[run] = np.add.reduceat(
                is_shared, sizes_to_offsets(right_sizes)[:-1], dtype=np.int64
            )
            self._marked[left_shingle_ids] = False
        return intersection_sizes
