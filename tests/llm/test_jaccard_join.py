"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    apply_random_edits,
    sort_rows,
    random_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from triplescape.llm.common import linking
from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.jaccard_join import (
    PartitionScheme,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)


def near_threshold_documents():
    """Generate near-duplicate clusters of varied lengths that straddle the similarity threshold.

    Also includes a transitive chain of overlapping texts and documents with shared boilerplate.
    """
    rng, texts = random.Random(0), []
    for cluster_id in range(70):
        original = words(round(6 * 1.06**cluster_id), cluster_id)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + len(original) // 35), seed)
            for seed in range(4)
        ]
    texts += [
        apply_random_edits(words(120, "crowd"), seed % 4, seed) for seed in range(60)
    ]
    texts += [
        " ".join(words(300, "chain")[start : start + 100]) for start in range(0, 100, 5)
    ]
    texts += [
        f"{random_text(40, 'boilerplate')} {random_text(seed % 12, seed)}"
        for seed in range(40)
    ]
    return list(zip(rng.sample(range(9999), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "deletion_share"), [(3, 0.9, 1 / 16), (1, 0.6, 1)]
)
def test_components_match_brute_force(spark, width, threshold, deletion_share):
    documents = near_threshold_documents()
    components_df = jaccard_components(
        create_df(spark, DOCUMENTS_SCHEMA, documents),
        JaccardSimilarity(width, threshold),
        deletion_share,
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        brute_force.jaccard_components(documents, width, threshold)
    )


def test_pairs_include_all_near_duplicates_and_one_edge_per_exact_duplicate(spark):
    documents = [*edge_case_documents(), *near_threshold_documents()]
    valid_documents = sorted(
        {
            (doc_id, text)
            for doc_id, text in documents
            if doc_id is not None and brute_force.words_of(text)
        }
    )
    min_id_by_text = {text: doc_id for doc_id, text in reversed(valid_documents)}
    expected = [
        (doc_id, min_id_by_text[text], 1.0, True)
        for doc_id, text in valid_documents
        if doc_id != min_id_by_text[text]
    ]
    shingle_sets = sorted(
        (doc_id, brute_force.shingle_set(text, 5))
        for text, doc_id in min_id_by_text.items()
    )
    for (low_id, a), (high_id, b) in combinations(shingle_sets, 2):
        if (overlap := len(a & b)) and 5 * overlap >= 4 * len(a | b):
            expected.append((high_id, low_id, overlap / len(a | b), False))
    assert sort_rows(
        jaccard_pairs(
            create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, documents)
        ).collect()
    ) == sort_rows(expected)


def test_components_handle_edge_cases_and_split_groups(spark, tiny_groups):
    documents = [
        *edge_case_documents(),
        *near_threshold_documents(),
        (10_000, apply_random_edits(words(30_000, 7), 300, 0)),
    ]
    components_df = jaccard_components(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, documents)
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        brute_force.jaccard_components(documents, 5, 0.8)
    )


def test_threshold_is_inclusive_in_every_size_band(spark):
    def make_text(pair_id, size):
        return " ".join(f"{pair_id}w{i}" for i in range(size))

    sizes = [(10 * n, 9 * n - missing) for n in range(1, 60) for missing in (0, 1)]
    documents = [
        (2 * n + side, make_text(n, pair[side]))
        for n, pair in enumerate(sizes)
        for side in (0, 1)
    ]
    components_df = jaccard_components(
        create_df(spark, DOCUMENTS_SCHEMA, documents), JaccardSimilarity(1, 0.9)
    )
    assert {
        row.doc_id for row in components_df.filter("doc_id <> component_id").collect()
    } == set(range(1, len(documents), 4))


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = linking._links
    monkeypatch.setattr(
        linking,
        "_links",
        lambda candidates_df, *args: candidate_counts.append(candidates_df.count())
        or original_links(candidates_df, *args),
    )
    documents = [
        (seed, apply_random_edits(words(150, 0), min(seed, 2), seed))
        for seed in range(500)
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, documents)
    )
    assert deduplicated_df.collect() == documents[:1]
    assert sum(candidate_counts) < 2 * len(documents)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = edge_case_documents()
    documents_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    for duplicate in [(6, "ONE"), (9, random_text(80, 9)), (None, random_text(80, 9))]:
        rows.remove(duplicate)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_band_segment_count_exceeds_max_pair_differences(threshold):
    scheme = PartitionScheme(JaccardSimilarity(1, threshold), deletion_share=0)
    for size in range(1, 500):
        candidate_sizes = np.array(
            [
                other_size
                for other_size in range(1, size + 1)
                if 100 * other_size >= round(100 * threshold) * size
            ]
        )
        band_indices = np.searchsorted(scheme.tops, candidate_sizes)
        assert band_indices[-1] - band_indices[0] <= 1
        assert np.all(
            scheme.segments[band_indices]
            > scheme.most_differences(candidate_sizes, size)
        )


@pytest.mark.parametrize("wrong", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_parameters(wrong):
    with pytest.raises(ValueError):
        JaccardSimilarity(*wrong)
