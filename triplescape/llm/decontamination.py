"""Detect benchmark contamination in training documents using a prefix-filtered set join.

Each window of a benchmark item is a set of n word shingles. A document span that contains m of them must
contain at least one of the n - m + 1 rarest, so only that prefix is joined with the corpus. A match on a prefix
shingle determines the window's position; if the window fits within the document there, the words are compared.

Windows are deduplicated within and across items, so each distinct window is searched for only once. Items are
joined back only to the matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns, map_batches
from triplescape.llm.common.corpus import (
    doc_key,
    sanitize_text,
    select_texts,
    without,
    workspace,
)
from triplescape.llm.common.filters import BloomFilter
from triplescape.llm.common.words import ALPHANUMERIC_TABLE, Shingles, EncodedWords
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join, skew_inner_join

_PREFIX_MATCH_TYPE = (
    "struct<shingle: bigint, position: int, first: int, context: array<string>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Window sizes and thresholds for contamination detection.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. It
    matches a document span of equal length that has at least `containment_percent` of its shingles at the same
    positions; 100 requires an exact match. A document is contaminated if it has at least one match and matching
    spans cover at least `hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                "windows and shingles need a word, and the containment must lie in (0, 100]"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return (doc_id, doc_key, n_words, n_hit, spans, item_ids, contaminated) for each row of `documents`.

    `benchmark` has columns (item_id, text). Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. `spans` holds the ranges [start, end) of matched words, and `item_ids` holds the distinct
    ids of the matched items as sorted strings.

    Null and empty texts have no words, so such documents are clean and such items match nothing. An item with a
    null id still matches but is omitted from `item_ids`, and duplicate items count once. Texts are never truncated.
    Rows with null or duplicate ids are evaluated like any other row. Other columns are ignored. Empty `documents`
    produce an empty result, and an empty benchmark leaves all documents clean.
    """
    with workspace(documents.sparkSession) as save:
        windows, item_sets = _build_benchmark_windows(benchmark, rule)
        widths = [width for (width,) in windows.select("width").distinct().collect()]
        prefixes = materialize_to_parquet(
            _select_prefix_shingles(windows, select_texts(documents), widths, rule)
        )
        match_prefixes = partial(
            _find_prefix_matches,
            wanted=BloomFilter.of(prefixes, "shingle"),
            widths=widths,
            reach=rule.window_words,
        )
        scanned_docs = materialize_to_parquet(
            add_batch_columns(
                select_texts(documents, doc_key()),
                match_prefixes,
                f"n_words bigint, sightings array<{_PREFIX_MATCH_TYPE}>",
            )
        )
        prefix_matches = scanned_docs.select(
            "doc_key", "n_words", F.inline("sightings")
        )
        hits = _aggregate_hits(
            _verify_matches(prefix_matches, prefixes, rule), item_sets
        )
        docs_with_hits = skew_lookup_join(
            scanned_docs.drop("sightings"), hits, "doc_key", "left"
        )
        return save(
            docs_with_hits.selectExpr(
                "doc_id",
                "doc_key",
                "n_words",
                "coalesce(n_hit, 0L) AS n_hit",
                "coalesce(spans, array()) AS spans",
                "coalesce(item_ids, array()) AS item_ids",
                f"coalesce(100 * n_hit >= {rule.hit_percent} * n_words, false) AS contaminated",
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    return without(
        documents, find_contamination(documents, benchmark, rule).filter("contaminated")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows (words, width, shingles, item_set, window) and their items (item_set, item_id).

    The windows are materialized. `width` is the number of words per shingle. Windows that occur in the same set of
    items share an `item_set`.
    """

    def extract_windows(batch: pa.RecordBatch) -> ColumnBatch:
        words = EncodedWords(batch["text"], ALPHANUMERIC_TABLE)
        windows = Shingles(words, rule.window_words)
        widths = np.minimum(windows.lengths, rule.shingle_words)
        counts = windows.lengths - widths + 1
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(windows.starts, counts),
            np.repeat(widths, counts),
        )
        return {
            "item_id": batch["item_id"].take(windows.owners),
            "words": _word_lists(words, windows.starts, windows.lengths),
            "width": widths,
            "shingles": to_list_array(hashes.view(np.int64), counts),
        }

    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_windows = materialize_to_parquet(
        map_batches(
            items,
            extract_windows,
            "item_id string, words array<string>, width int, shingles array<bigint>",
        )
    )
    item_set_hash = F.expr(
        "array(bit_xor(xxhash64(1, item_id)), bit_xor(xxhash64(2, item_id))) AS item_set"
    )
    windows = (
        item_windows.distinct().groupBy("words", "width", "shingles").agg(item_set_hash)
    )
    windows = materialize_to_parquet(
        windows.withColumn("window", F.monotonically_increasing_id())
    )
    members = skew_lookup_join(
        item_windows.select("words", "item_id"),
        windows.select("words", "item_set"),
        "words",
    )
    return windows, members.select("item_set", "item_id").distinct()


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Return each window's rarest shingles by corpus frequency, with their `offset` in the window."""
    min_overlap = F.expr(
        f"(size(shingles) * {rule.containment_percent} + 99) div 100 AS needed"
    )
    shingles = windows.select(
        "*", min_overlap, F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = BloomFilter.of(shingles, "shingle")

    def count_shingles(batch: pa.RecordBatch) -> ColumnBatch:
        hashes, counts = np.unique(
            _filter_shingles(
                EncodedWords(batch["text"], ALPHANUMERIC_TABLE), bloom_filter, widths
            )[1],
            return_counts=True,
        )
        return {"shingle": hashes, "count": counts}

    counts = map_batches(
        texts.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    counts = materialize_to_parquet(
        counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    ranked = skew_lookup_join(shingles, counts, "shingle", "left").withColumn(
        "rarity", rarity_rank
    )
    prefixes = ranked.filter(
        "rarity <= size(shingles) - needed + 1 AND count IS NOT NULL"
    )
    return prefixes.selectExpr(
        "shingle",
        "offset",
        "size(words) AS length",
        "words",
        "width",
        "needed",
        "item_set",
    )


def _filter_shingles(
    words: EncodedWords, wanted: BloomFilter, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the shingles that pass the Bloom filter, in text order."""
    word_hashes = words.hashes()
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for width in widths:
        all_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        all_hashes = rolling_hashes(word_hashes, all_starts, width)
        passed = wanted.passing(all_hashes)
        starts.append(all_starts[passed])
        hashes.append(all_hashes[passed])
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(hashes)[order]


def _find_prefix_matches(
    batch: pa.RecordBatch, wanted: BloomFilter, widths: Sequence[int], reach: int
) -> ColumnBatch:
    """Find the prefix shingle matches in each text, with the surrounding words starting at position `first`."""
    words = EncodedWords(batch["text"], ALPHANUMERIC_TABLE)
    starts, hashes = _filter_shingles(words, wanted, widths)
    counts = np.diff(np.searchsorted(starts, words.bounds))
    text_indices = parent_indices(counts)
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]
    context_starts = np.maximum(starts - reach + 1, text_starts)
    context = _word_lists(
        words, context_starts, np.minimum(starts + reach, text_ends) - context_starts
    )
    fields = [
        hashes.view(np.int64),
        starts - text_starts,
        context_starts - text_starts,
        context,
    ]
    prefix_matches = pa.StructArray.from_arrays(
        fields, ["shingle", "position", "first", "context"]
    )
    return {"n_words": words.counts, "sightings": to_list_array(prefix_matches, counts)}


def _word_lists(
    words: EncodedWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        words.vocabulary.take(words.codes[concat_ranges(starts, lengths)]), lengths
    )


def _verify_matches(
    prefix_matches: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the spans around prefix matches that pass the length and position filters and the word comparison.

    A shingle has few distinct (offset, length) alignments, no matter how many windows have it in their prefix.
    """
    join_keys = ["shingle", "offset", "length"]
    aligned = skew_lookup_join(
        prefix_matches, prefixes.select(*join_keys).distinct(), "shingle"
    )
    span_words = "if(start >= 0 AND start + length <= n_words, slice(context, start - first + 1, length), NULL)"
    aligned = aligned.withColumn("start", F.expr("position - offset"))
    candidates = aligned.selectExpr(
        "doc_key", "start", *join_keys, f"{span_words} AS stretch"
    ).filter("stretch IS NOT NULL")
    if rule.containment_percent == 100:
        return skew_lookup_join(
            candidates,
            prefixes.withColumnRenamed("words", "stretch"),
            [*join_keys, "stretch"],
        )
    matching_positions = "filter(sequence(1, length - width + 1), i -> slice(words, i, width) = slice(stretch, i, width))"
    return skew_inner_join(candidates.distinct(), prefixes, join_keys).filter(
        f"size({matching_positions}) >= needed"
    )


def _aggregate_hits(matches: DataFrame, item_sets: DataFrame) -> DataFrame:
    hits = matches.groupBy("doc_key").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1))))) AS hit"
        ),
        F.collect_set("item_set").alias("item_sets"),
    )
    hits = materialize_to_parquet(hits)
    items = skew_inner_join(
        hits.select("doc_key", F.explode("item_sets").alias("item_set")),
        item_sets,
        ["item_set"],
    )
    hits = hits.join(
        items.groupBy("doc_key").agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids")
        ),
        "doc_key",
    )
    first_positions = (
        "filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1)"
    )
    last_positions = (
        "filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1)"
    )
    spans = f"zip_with({first_positions}, {last_positions}, (start, last) -> named_struct('start', start, 'end', last + 1))"
    return materialize_to_parquet(
        hits.selectExpr(
            "doc_key", "bigint(size(hit)) AS n_hit", f"{spans} AS spans", "item_ids"
        )
    )
