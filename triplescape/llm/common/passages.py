"""Find exact duplicate passages, regardless of paragraph boundaries, that can be removed without losing content.

Each window of words gets a single MinHash signature: the minimum hash of its half-length shingles.
Adjacent windows usually share a signature, so a text has few of them, and identical windows always collide.
Only windows with colliding signatures are compared.

A window's original (the `keeper` column) is its first occurrence with no words removed yet; all other occurrences
are duplicates. An original may overlap a duplicate of another window, so a duplicate is removed only if its
original overlaps no duplicates and is therefore guaranteed to be retained.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    search_sorted_indices,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from triplescape.llm.common.batches import ColumnBatch, map_batches
from triplescape.llm.common.collisions import Entries, find_colliding_entries
from triplescape.llm.common.filters import bloom_filtered_lookup
from triplescape.llm.common.words import Shingles, EncodedWords
from triplescape.operators.numbering import with_row_index
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

_WINDOW_SCHEMA = "hash bigint, check int, doc bigint, start int, may_keep boolean"
_RUN_SCHEMA = "doc bigint, start int, last int, keeper bigint, shift int, cut_last int"


def find_duplicate_passages(
    texts: DataFrame, removed_spans: DataFrame, width: int, within_texts: bool
) -> DataFrame:
    """Return (doc_key, passages): spans (start, n_words) of `width`-word windows that are each retained elsewhere.

    `texts` has columns (doc_key, text). Keys must not contain nulls, and smaller keys take precedence.
    `removed_spans` has columns (doc_key, lost), listing the spans (start, n_words) already marked for removal.
    An occurrence in the same text as its original counts as a duplicate only if `within_texts` is set and the two
    do not overlap.
    """
    collisions = find_colliding_entries(
        texts, partial(_compute_signatures, width=width, within_texts=within_texts)
    )
    collisions_by_doc = collisions.groupBy(
        F.expr("struct(node AS doc_id, tag AS text_hash) AS doc_key")
    )
    candidates = collisions_by_doc.agg(F.collect_set("key").alias("keys")).join(
        removed_spans, "doc_key", "left"
    )
    candidates = with_row_index(
        materialize_to_parquet(candidates), ["doc_key"], name="doc"
    )
    candidate_texts = bloom_filtered_lookup(
        texts, candidates, "doc_key"
    ).dropDuplicates(["doc_key"])
    windows = materialize_to_parquet(
        map_batches(
            candidate_texts,
            partial(_find_candidate_windows, width=width),
            _WINDOW_SCHEMA,
        )
    )
    removable = _filter_intact_originals(
        materialize_to_parquet(_find_duplicate_runs(windows, width, within_texts)),
        width,
    )
    passages = removable.groupBy("doc").agg(
        F.collect_list(F.struct("start", "n_words")).alias("passages")
    )
    return passages.join(candidates, "doc").select("doc_key", "passages")


def _find_duplicate_runs(
    windows: DataFrame, width: int, within_texts: bool
) -> DataFrame:
    """Return runs of duplicate windows (`start` to `last` in `doc`) with originals `shift` words later in `keeper`."""
    originals = windows.groupBy("hash", "check").agg(
        F.expr("min(doc) FILTER (WHERE may_keep) AS keeper"),
        F.expr("min_by(start, doc) FILTER (WHERE may_keep) AS kept_at"),
        F.expr("count(*) > 1 AS repeats"),
    )
    originals = materialize_to_parquet(
        originals.filter("repeats AND keeper IS NOT NULL").drop("repeats")
    )
    is_duplicate = (
        f"doc <> keeper OR {within_texts} AND abs(kept_at - start) >= {width}"
    )
    duplicates = skew_lookup_join(windows, originals, ["hash", "check"]).filter(
        is_duplicate
    )
    duplicates = duplicates.selectExpr(
        "doc", "start", "keeper", "kept_at - start AS shift"
    ).repartition("doc")
    return map_batches(
        duplicates.sortWithinPartitions("doc", "start"),
        partial(_merge_windows_into_runs, width=width),
        _RUN_SCHEMA,
    )


def _filter_intact_originals(runs: DataFrame, width: int) -> DataFrame:
    """Return (doc, start, n_words) for the windows in `runs` whose originals do not overlap any duplicate."""
    cuts = runs.filter("cut_last IS NOT NULL").groupBy(F.col("doc").alias("keeper"))
    cuts = cuts.agg(F.expr("collect_list(struct(start, cut_last AS last)) AS cuts"))

    def build_overlap_predicate(first: str, last: str) -> str:
        return f"cut -> cut.start < {last} + shift + {width} AND {first} + shift < cut.last + {width}"

    runs_with_cuts = skew_lookup_join(runs, cuts, "keeper", "left")
    runs_with_cuts = runs_with_cuts.withColumn(
        "cuts", F.expr(f"filter(cuts, {build_overlap_predicate('start', 'last')})")
    )
    removable_starts = f"filter(sequence(start, last), window -> NOT exists(cuts, {build_overlap_predicate('window', 'window')}))"
    per_window_spans = f"transform({removable_starts}, window -> struct(window AS start, {width} AS n_words))"
    full_run_span = f"array(struct(start, last - start + {width} AS n_words))"
    return runs_with_cuts.selectExpr(
        "doc", f"inline(if(array_size(cuts) > 0, {per_window_spans}, {full_run_span}))"
    )


def _min_hashes(windows: Shingles, word_hashes: np.ndarray) -> np.ndarray:
    half_width = (windows.width + 1) // 2
    minima = rolling_hashes(
        word_hashes, np.arange(max(len(word_hashes) - half_width + 1, 0)), half_width
    )
    covered = 1
    shingles_per_window = windows.width - half_width + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima[windows.starts]


def _compute_signatures(
    batch: pa.RecordBatch, width: int, within_texts: bool
) -> Entries:
    """Return the distinct signatures of each text.

    If `within_texts` is set, a signature that recurs at least `width` words later in the same text gets a second,
    synthetic entry to force a collision.
    """
    windows = Shingles(EncodedWords(batch["text"]), width, short=False)
    signatures = _min_hashes(windows, windows.words.hashes())
    is_run_start = run_start_mask(signatures) | run_start_mask(windows.owners)
    endpoints = np.flatnonzero(is_run_start | np.roll(is_run_start, -1))
    endpoints = endpoints[np.argsort(signatures[endpoints], kind="stable")]
    is_first = run_start_mask(signatures[endpoints]) | run_start_mask(
        windows.owners[endpoints]
    )
    first_indices = endpoints[is_first]
    last_indices = endpoints[np.roll(is_first, -1)]
    selected = np.concatenate(
        [
            first_indices,
            first_indices[within_texts & (last_indices - first_indices >= width)],
        ]
    )
    doc_ids, text_hashes = (
        field.to_numpy()[windows.owners[selected]]
        for field in batch["doc_key"].flatten()
    )
    return {
        "key": signatures[selected],
        "node": doc_ids,
        "tag": text_hashes + (np.arange(len(selected)) >= len(first_indices)),
    }


def _find_candidate_windows(batch: pa.RecordBatch, width: int) -> ColumnBatch:
    """Return the windows with colliding signatures, excluding those already removed in full.

    `may_keep` marks the first occurrence of a window in each text that has no removed words.
    """
    words = EncodedWords(batch["text"])
    windows = Shingles(words, width, short=False)
    word_hashes = words.hashes()
    signatures = _min_hashes(windows, word_hashes)
    removed_prefix_sums = sizes_to_offsets(_removed_word_mask(words, batch["lost"]))
    removed_counts = (
        removed_prefix_sums[windows.starts + width]
        - removed_prefix_sums[windows.starts]
    )
    has_collision = (
        search_sorted_indices(
            np.sort(flatten_list_array(batch["keys"])[0].view(np.uint64)), signatures
        )
        >= 0
    )
    selected = np.flatnonzero(has_collision & (removed_counts < width))
    hashes = rolling_hashes(mix64(word_hashes), windows.starts[selected], width)
    text_indices = windows.owners[selected]
    intact = np.flatnonzero(removed_counts[selected] == 0)
    may_keep = np.zeros(len(selected), bool)
    may_keep[
        intact[np.unique((hashes + mix64(text_indices))[intact], return_index=True)[1]]
    ] = True
    return {
        "hash": hashes,
        "check": signatures[selected].astype(np.int32),
        "doc": batch["doc"].to_numpy()[text_indices],
        "start": windows.starts[selected] - words.bounds[text_indices],
        "may_keep": may_keep,
    }


def _removed_word_mask(words: EncodedWords, spans: pa.ListArray) -> np.ndarray:
    starts, lengths = (
        spans.flatten().field(name).to_numpy() for name in ("start", "n_words")
    )
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = np.zeros(len(words.codes), bool)
    is_removed[concat_ranges(offsets + starts, lengths)] = True
    return is_removed


def _merge_windows_into_runs(batch: pa.RecordBatch, width: int) -> ColumnBatch:
    """Merge consecutive windows whose originals are also consecutive into one row per run.

    Overlapping or adjacent runs form a single range to remove (a cut). The first run of each cut stores the
    position of the cut's last window in `cut_last`.
    """
    doc, start, original_doc, shift = (column.to_numpy() for column in batch.columns)
    is_run_start = np.any(
        [
            run_start_mask(key)
            for key in (doc, original_doc, shift, start - np.arange(len(start)))
        ],
        axis=0,
    )
    is_cut_start = run_start_mask(doc) | (np.diff(start, prepend=0) > width)
    cut_last = start[np.roll(is_cut_start, -1)][np.cumsum(is_cut_start) - 1]
    runs = {name: batch[name].filter(is_run_start) for name in batch.column_names}
    return runs | {
        "last": start[np.roll(is_run_start, -1)],
        "cut_last": pa.array(cut_last[is_run_start], mask=~is_cut_start[is_run_start]),
    }
