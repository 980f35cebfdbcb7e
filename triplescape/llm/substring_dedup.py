"""Remove duplicate paragraphs and passages from documents.

Paragraphs are matched with MinHash LSH, verified by exact Jaccard similarity and clustered into connected
components. Paragraph matching can miss a verbatim passage that starts or ends mid-paragraph, so the `passages`
module then searches the remaining text for those.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    run_start_mask,
)
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns, map_batches
from triplescape.llm.common.collisions import find_colliding_signatures
from triplescape.llm.common.corpus import (
    DOC_KEY,
    digest,
    doc_id,
    doc_key,
    sanitize_text,
    unwrap_columns,
    workspace,
    wrap_columns,
)
from triplescape.llm.common.filters import bloom_filtered_lookup
from triplescape.llm.common.linking import deduplicate_texts, find_duplicate_components
from triplescape.llm.common.minhash import MinHashLSH
from triplescape.llm.common.passages import find_duplicate_passages
from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.common.spans import cut_out, merge_spans
from triplescape.llm.common.words import word_counts
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 50,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.999,
    max_hashes: int = 96,
    passages_within_documents: bool = False,
) -> DataFrame:
    """Return every row of `documents` with duplicate spans of at least `min_words` words removed from `text`.

    A paragraph is a line of at least `min_words` words, a block of shorter lines that totals that many words up to
    a blank line, or the text between two such paragraphs. In each cluster of similar paragraphs, the first by
    doc_id and then line is kept. For a verbatim passage, the first occurrence unaffected by paragraph removal is
    kept, and the others are removed only if it remains intact, so every removed passage still exists somewhere.

    Paragraphs are also deduplicated within a document. The document that retains a passage keeps all of its own
    occurrences, such as a refrain, unless `passages_within_documents` is set.

    Three columns are added, replacing any with the same name; all other columns pass through. Line and word
    positions are zero-based and refer to the original text.

    - `removed_paragraphs`: (line, start, n_words, kept_doc_id, kept_line);
    - `removed_spans`: (start, n_words) of all removed text, with paragraphs and passages merged;
    - `n_removed_words`: the number of words in those spans.

    Texts without duplicates, including null and empty ones, are returned unchanged; a fully duplicated text is
    returned with no words. Long texts and lines are not truncated. Duplicate rows count once and get identical
    results. Different texts with the same id are ordered by hash, and null ids sort last. Empty input produces
    empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    texts = documents.select(
        _doc_priority_key(), doc_id(), sanitize_text().alias("text")
    )
    with workspace(documents.sparkSession) as save:
        paragraphs = _find_duplicate_paragraphs(
            texts,
            min_words,
            similarity,
            MinHashLSH.tuned(similarity, recall, max_hashes),
        )
        removed_paragraphs = paragraphs.toDF("doc_key", "lost")
        passages = find_duplicate_passages(
            texts.drop("doc_id"),
            removed_paragraphs,
            min_words,
            passages_within_documents,
        )
        removals = save(paragraphs.join(passages, "doc_key", "full"))
    with_removals = bloom_filtered_lookup(
        wrap_columns(documents, _doc_priority_key()), removals, "doc_key", "left"
    )
    added_schema = "text string, removed_spans array<struct<start: int, n_words: int>>, n_removed_words bigint"
    deduplicated = add_batch_columns(
        with_removals, _remove_spans, added_schema, drop=["passages"]
    )
    return unwrap_columns(
        deduplicated,
        documents,
        "removed_paragraphs",
        "removed_spans",
        "n_removed_words",
    )


def _doc_priority_key() -> Column:
    """Return a `doc_key` without nulls. The document with the smallest key retains any duplicated text."""
    return (
        doc_key()
        .withField("doc_id", F.coalesce(doc_id(), F.lit(_MAX_DOC_ID)))
        .alias("doc_key")
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: JaccardSimilarity, lsh: MinHashLSH
) -> DataFrame:
    """Return (doc_key, removed_paragraphs) for documents with at least one paragraph to remove."""
    extract_paragraphs = partial(_extract_paragraphs, min_words=min_words)
    schema = f"{DOC_KEY}, doc_id bigint, line int, start int, n_words int, text string"
    with workspace(texts.sparkSession) as save:
        paragraphs = materialize_to_parquet(
            map_batches(texts, extract_paragraphs, schema).select("*", digest())
        )
        distinct = deduplicate_texts(paragraphs)
        collisions = find_colliding_signatures(distinct.rows, lsh.signatures)
        buckets = collisions.selectExpr(
            "key AS bucket", "node", "true AS probes", "true AS listed"
        )
        clusters = find_duplicate_components(distinct, buckets, similarity).select(
            "digest", "component"
        )
        occurrences = paragraphs.drop("text").withColumn(
            "order", F.struct("doc_key", "line", "doc_id")
        )
        members = materialize_to_parquet(
            skew_lookup_join(occurrences, clusters, "digest")
        )
        first_occurrences = materialize_to_parquet(
            members.groupBy("component").agg(F.min("order").alias("first"))
        )
        removal = F.expr(
            "struct(line, start, n_words, first.doc_id AS kept_doc_id, first.line AS kept_line)"
        )
        duplicates = skew_lookup_join(members, first_occurrences, "component").filter(
            "doc_key <> first.doc_key OR line <> first.line"
        )
        return save(
            duplicates.groupBy("doc_key").agg(
                F.sort_array(F.collect_set(removal)).alias("removed_paragraphs")
            )
        )


def _extract_paragraphs(batch: pa.RecordBatch, min_words: int) -> ColumnBatch:
    """Split each text into paragraphs and return those with at least `min_words` words."""
    lines_by_doc = pc.split_pattern(batch["text"], "\n")
    lines = lines_by_doc.flatten()
    doc_offsets = lines_by_doc.offsets.to_numpy()
    line_word_counts = word_counts(lines)
    doc_indices = parent_indices(np.diff(doc_offsets))
    word_offsets = sizes_to_offsets(line_word_counts)

    def merge_short_groups(bounds: np.ndarray, breaks: np.ndarray | bool) -> np.ndarray:
        """Merge adjacent line groups shorter than `min_words`, except across `breaks` and document boundaries."""
        is_long = np.diff(word_offsets[bounds]) >= min_words
        return bounds[
            np.append(
                is_long
                | run_start_mask(is_long)
                | run_start_mask(doc_indices[bounds[:-1]])
                | breaks,
                True,
            )
        ]

    block_bounds = merge_short_groups(
        np.arange(len(lines) + 1), breaks=run_start_mask(line_word_counts == 0)
    )
    bounds = merge_short_groups(block_bounds, breaks=False)
    sizes = np.diff(word_offsets[bounds])
    selected = np.flatnonzero(sizes >= min_words)
    start_lines = bounds[selected]
    row_indices = doc_indices[start_lines]
    return {
        "doc_key": batch["doc_key"].take(row_indices),
        "doc_id": batch["doc_id"].take(row_indices),
        "line": start_lines - doc_offsets[row_indices],
        "start": word_offsets[start_lines] - word_offsets[doc_offsets[row_indices]],
        "n_words": sizes[selected],
        "text": pc.binary_join(
            to_list_array(lines, np.diff(bounds)).take(selected),
            pa.scalar("\n", lines.type),
        ),
    }


def _remove_spans(batch: pa.RecordBatch) -> ColumnBatch:
    paragraphs = [
        doc_paragraphs or []
        for doc_paragraphs in batch["removed_paragraphs"].to_pylist()
    ]
    spans_by_doc = (
        doc_paragraphs + (doc_passages or [])
        for doc_paragraphs, doc_passages in zip(
            paragraphs, batch["passages"].to_pylist(), strict=True
        )
    )
    removed_spans = [
        merge_spans((span["start"], span["n_words"]) for span in spans)
        for spans in spans_by_doc
    ]
    return {
        "text": list(map(cut_out, batch["text"].to_pylist(), removed_spans)),
        "removed_paragraphs": paragraphs,
        "removed_spans": removed_spans,
        "n_removed_words": [
            sum(length for _, length in spans) for spans in removed_spans
        ],
    }
