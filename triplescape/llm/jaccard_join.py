"""Exact Jaccard self-join on word shingles, using a partitioning of the shingle universe.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Two similar sets differ in at most H shingles. Shingles are hashed into segments, and H + 1 probe units are
allocated, at most two per segment. By the pigeonhole principle, the sets are either equal in a segment with one
unit or differ by at most one shingle in a segment with two. Exact matches are found through the segments' subsets,
and near matches through the subsets' one-deletion neighbourhoods. Each set allocates its units to the shortest
posting lists, which avoids boilerplate and empty segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)
from triplescape.llm.common.batches import MAX_BATCH_ROWS, add_batch_columns
from triplescape.llm.common.collisions import Signatures, find_colliding_signatures
from triplescape.llm.common.corpus import (
    digest,
    doc_key,
    sanitize_text,
    select_texts,
    workspace,
)
from triplescape.llm.common.filters import bloom_filtered_lookup
from triplescape.llm.common.linking import (
    DistinctTexts,
    deduplicate_texts,
    find_duplicate_components,
    find_similar_pairs,
)
from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.common.words import (
    LOWERCASE_TABLE,
    WORD_PATTERN,
    Shingles,
    EncodedWords,
)
from triplescape.operators.graph.structure import join_endpoints
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

DELETION_SHARE = 1 / 16

# Signature tag layout: these flags in the low bits, then the segment, then the set's spare units in the upper 32 bits.
_INDEXED, _DELETION, _DEEP = 1, 2, 4
_FLAG_BITS = 3

_TOKEN_BITS = 64 - MAX_BATCH_ROWS.bit_length()
_MAX_SET_SIZE = 2**31
_MIN_DELETION_SEGMENTS = 3


def jaccard_components(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    deletion_share: float = DELETION_SHARE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row: its shingle set size and its connected component's minimum id.

    `deletion_share` is the fraction of segments whose one-deletion neighbourhoods are indexed. Higher values
    enlarge the index but make long posting lists easier to avoid; the result is exact for any value.

    A null or blank text has no shingles and forms its own component. Texts are never truncated. Rows that share
    an id are each compared by their own text. Rows with a null id are linked normally, but `component_id` is null
    only if every id in the component is null. Other columns are ignored. Empty input produces empty output.
    """

    def count_shingles(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            "n_shingles": Shingles(
                EncodedWords(batch["text"], LOWERCASE_TABLE), similarity.shingle_words
            ).sets()[1]
        }

    with workspace(documents.sparkSession) as save:
        groups_df = _find_duplicate_groups(documents, similarity, deletion_share)
        counts_df = materialize_to_parquet(
            add_batch_columns(
                select_texts(documents, digest(sanitize_text())),
                count_shingles,
                "n_shingles bigint",
            )
        )
        joined_df = skew_lookup_join(counts_df, groups_df, "digest", "left")
        return save(
            joined_df.select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def jaccard_pairs(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    deletion_share: float = DELETION_SHARE,
) -> DataFrame:
    """Return the edges behind `jaccard_components` as (doc_id, other_id, jaccard, is_copy), with other_id < doc_id.

    Exact duplicates are represented by their minimum id, and each duplicate is linked only to that representative.
    Every similar pair of representatives is returned, so unlike the components, the output is quadratic in the size
    of a near-duplicate group. Rows with a null id or no words have no edges, and duplicate rows count once.
    """
    non_null_id_df = documents.filter("doc_id IS NOT NULL")
    with workspace(documents.sparkSession) as save:
        texts, postings_df = _build_inverted_index(
            non_null_id_df, similarity, deletion_share
        )
        pairs_df = materialize_to_parquet(
            find_similar_pairs(texts, postings_df, similarity)
        )
        endpoints_df = join_endpoints(
            pairs_df, texts.nodes.selectExpr("node AS id", "first_id")
        )
        id_exprs = (
            f"{func}(source_first_id, target_first_id)"
            for func in ("greatest", "least")
        )
        representatives_df = texts.nodes.filter("copies > 1").select(
            "digest", "first_id"
        )
        duplicates_df = skew_lookup_join(
            materialize_to_parquet(
                non_null_id_df.select("doc_id", digest(sanitize_text()))
            ),
            representatives_df,
            "digest",
        )
        duplicate_edges_df = duplicates_df.selectExpr(
            "doc_id", "first_id AS other_id", "1d AS jaccard", "true AS is_copy"
        )
        return save(
            duplicate_edges_df.union(
                endpoints_df.selectExpr(*id_exprs, "jaccard", "false")
            )
            .filter("doc_id <> other_id")
            .distinct()
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    deletion_share: float = DELETION_SHARE,
) -> DataFrame:
    """Keep the row with the minimum id in each component of `jaccard_components`, preserving all columns.

    Null ids sort last, and duplicate rows are reduced to one. Texts without words belong to no group and are all kept.
    """
    with workspace(documents.sparkSession) as save:
        groups_df = _find_duplicate_groups(documents, similarity, deletion_share)
        keys_df = materialize_to_parquet(
            documents.select(doc_key(), digest(sanitize_text()))
        )
        members_df = materialize_to_parquet(
            skew_lookup_join(keys_df, groups_df, "digest")
        )
        min_doc_key = F.min(F.struct(F.col("doc_key.doc_id").isNull(), "doc_key"))[
            "doc_key"
        ]
        representatives_df = (
            members_df.groupBy("component")
            .agg(min_doc_key.alias("doc_key"))
            .select("doc_key", F.lit(True).alias("stays"))
        )
        keep_flags_df = save(
            members_df.groupBy("doc_key")
            .agg(F.count("*").alias("rows"))
            .join(representatives_df, "doc_key", "left")
        )
    flagged_df = bloom_filtered_lookup(
        documents.select(F.struct("*").alias("row"), doc_key()),
        keep_flags_df,
        "doc_key",
        "left",
    )
    unique_df = flagged_df.filter("rows IS NULL OR stays AND rows = 1").select("row.*")
    if keep_flags_df.filter("stays AND rows > 1").isEmpty():
        return unique_df
    return unique_df.union(
        flagged_df.filter("stays AND rows > 1")
        .dropDuplicates(["doc_key"])
        .select("row.*")
    )


def _build_inverted_index(
    documents: DataFrame, similarity: JaccardSimilarity, deletion_share: float
) -> tuple[DistinctTexts, DataFrame]:
    """Return the distinct texts that contain words, each with its `first_id`, and their postings."""
    non_blank_df = select_texts(documents).filter(F.col("text").rlike(WORD_PATTERN))
    texts = deduplicate_texts(
        non_blank_df.select("*", digest()), F.min("doc_id").alias("first_id")
    )
    return texts, _allocate_probes(
        materialize_to_parquet(
            find_colliding_signatures(
                texts.rows, PartitionScheme(similarity, deletion_share).signatures
            )
        )
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity, deletion_share: float
) -> DataFrame:
    """Return (digest, component, component_id) for each text that has an exact or near duplicate."""
    duplicates_df = find_duplicate_components(
        *_build_inverted_index(documents, similarity, deletion_share), similarity
    )
    component_ids_df = materialize_to_parquet(
        duplicates_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return materialize_to_parquet(
        skew_lookup_join(duplicates_df, component_ids_df, "component").select(
            "digest", "component", "component_id"
        )
    )


class PartitionScheme:
    """Groups sets into size bands and partitions the shingle universe into segments for each band.

    A pair is found in the band of its smaller set. Bands are wide enough that a set only needs to probe its own
    band, where it is also indexed, and sometimes the next lower one.
    """

    def __init__(self, similarity: JaccardSimilarity, deletion_share: float) -> None:
        self.shingle_words = similarity.shingle_words
        self.numerator, self.denominator = similarity.ratio
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            lower_bound = upper_bounds[-1] + 1
            upper_bounds.append(
                max(
                    lower_bound * self.denominator // self.numerator,
                    lower_bound * 5 // 4,
                )
            )
        self.tops = np.array(upper_bounds)
        self.segments = (
            self.most_differences(
                self.tops, self.tops * self.denominator // self.numerator
            )
            + 1
        )
        deletion_segment_counts = np.maximum(
            np.ceil(self.segments * deletion_share).astype(np.int64),
            _MIN_DELETION_SEGMENTS,
        )
        self.deep_segments = np.minimum(deletion_segment_counts, self.segments)

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size)
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def signatures(self, texts: pa.Array) -> Signatures:
        shingles = Shingles(EncodedWords(texts, LOWERCASE_TABLE), self.shingle_words)
        packed = (
            shingles.owners.astype(np.uint64) << _TOKEN_BITS
            | shingles.hashes() >> 64 - _TOKEN_BITS
        )
        packed = sorted_distinct(packed)
        row_indices = (packed >> _TOKEN_BITS).astype(np.int64)
        tokens = mix64(packed & 2**_TOKEN_BITS - 1)
        sizes = np.bincount(row_indices, minlength=len(texts))
        index_bands = np.searchsorted(self.tops, sizes)
        lower_bands = np.searchsorted(
            self.tops, -(-sizes * self.numerator // self.denominator)
        )
        index_signatures = self._in_bands(
            index_bands, sizes > 0, sizes, row_indices, tokens, _INDEXED
        )
        lower_signatures = self._in_bands(
            lower_bands, lower_bands < index_bands, sizes, row_indices, tokens, 0
        )
        return Signatures(
            *map(np.concatenate, zip(*index_signatures, *lower_signatures, strict=True))
        )

    def _in_bands(
        self,
        bands: np.ndarray,
        set_mask: np.ndarray,
        sizes: np.ndarray,
        row_indices: np.ndarray,
        tokens: np.ndarray,
        flags: int,
    ) -> tuple[Signatures, Signatures]:
        """Return the subset and deletion signatures of the sets selected by `set_mask`, each in its given band."""
        segment_counts = self.segments[bands] * set_mask
        deletion_segment_counts = self.deep_segments[bands]
        spare_units = (
            segment_counts
            + deletion_segment_counts
            - self.most_differences(sizes, np.minimum(sizes, self.tops[bands]))
            - 1
        )
        set_indices = parent_indices(segment_counts)
        segments = concat_ranges(0, segment_counts)
        tags = (
            spare_units[set_indices] << 32
            | segments << _FLAG_BITS
            | (segments < deletion_segment_counts[set_indices]) * _DEEP
            | flags
        )

        # A subset's key is a sum over its shingle hashes, so deleting a shingle is a single subtraction.
        keys = mix64(~(bands[set_indices] << 32 | segments))
        token_mask = set_mask[row_indices]
        row_indices = row_indices[token_mask]
        tokens = tokens[token_mask]
        token_segments = (tokens >> 33).astype(np.int64) * segment_counts[
            row_indices
        ] >> 31
        slots = sizes_to_offsets(segment_counts)[row_indices] + token_segments
        np.add.at(keys, slots, tokens)
        deletion_indices = np.flatnonzero(
            token_segments < deletion_segment_counts[row_indices]
        )
        slots = slots[deletion_indices]
        deletions = Signatures(
            keys[slots] - tokens[deletion_indices],
            row_indices[deletion_indices],
            tags[slots] | _DELETION,
        )
        return Signatures(keys, set_indices, tags), deletions


def _allocate_probes(signatures: DataFrame) -> DataFrame:
    """Return the index postings and the probes that remain after pruning each set's most expensive units.

    A segment's first unit probes the indexed subsets with its subset. The second also probes the indexed deletions
    with its subset, and the indexed subsets with its deletions. Signatures with no collision are absent and cost zero.
    """
    entries_df = signatures.selectExpr(
        "key",
        "node",
        "shiftright(tag, 32) AS spare",
        f"shiftright(tag & {2**32 - 1}, {_FLAG_BITS}) AS segment",
        f"tag & {_INDEXED} > 0 AS indexed",
        f"tag & {_DELETION} > 0 AS deletion",
        f"tag & {_DEEP} > 0 AS deep",
    )
    posting_counts_df = entries_df.groupBy("key").agg(
        F.expr("count_if(indexed AND NOT deletion) AS subsets"),
        F.expr("count_if(indexed AND deletion) AS deletions"),
        F.expr("bool_or(indexed) AND NOT bool_and(deletion) AS reachable"),
    )
    entries_df = materialize_to_parquet(
        skew_lookup_join(
            entries_df,
            materialize_to_parquet(
                posting_counts_df.filter("reachable").drop("reachable")
            ),
            "key",
        )
    )
    lookups_df = entries_df.selectExpr(
        "*",
        """stack(2,
            false, if(deletion, 2, 1), subsets - int(indexed AND NOT deletion),
            true, 2, if(deep AND NOT deletion, deletions, NULL)
        ) AS (among_deletions, unit, cost)""",
    ).filter("cost IS NOT NULL")

    # Costs are cumulative within a segment, so the second unit is always pruned before the first.
    probe_window = Window.partitionBy("node", "indexed")
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "indexed", "segment").orderBy("unit")
    )
    cost_rank = F.dense_rank().over(
        probe_window.orderBy(F.desc("price"), F.desc("unit"), "segment")
    )
    ranked_df = (
        lookups_df.repartition("node")
        .withColumn("price", cumulative_cost)
        .withColumn("place", cost_rank)
    )
    probes_df = ranked_df.filter("place > spare AND cost > 0")
    probes_df = probes_df.selectExpr(
        "xxhash64(key, among_deletions) AS bucket",
        "node",
        "true AS probes",
        "false AS listed",
    )
    return probes_df.union(
        entries_df.filter("indexed").selectExpr(
            "xxhash64(key, deletion)", "node", "false", "true"
        )
    )
