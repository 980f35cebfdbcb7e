"""Tests for exact Jaccard verification within a block and the bounds used to prune candidate pairs."""

from fractions import Fraction
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text
from triplescape.llm.common import similarity
from triplescape.llm.common.similarity import JaccardSimilarity, verified_pairs

_BLOCK_MEMBERS = st.fixed_dictionaries(
    {
        "block": st.integers(0, 1),
        "is_left": st.booleans(),
        "buckets": st.lists(st.integers(-1, 1), min_size=1, unique=True),
        "common": st.integers(1, 12),
        "own": st.integers(0, 3),
    }
)


def find_linked_pairs(rows, measure):
    batches = verified_pairs(
        iter([pa.RecordBatch.from_pylist(sorted(rows, key=lambda row: row["block"]))]),
        measure,
    )
    return {
        pair
        for batch in batches
        for pair in zip(batch["src"].tolist(), batch["dst"].tolist(), strict=True)
    }


def make_single_block(texts):
    members = product([True, False], enumerate(texts))
    return [
        dict(block=0, is_left=is_left, node=n, component=n, buckets=[7], text=text)
        for is_left, (n, text) in members
    ]


def make_overlapping_text(node, num_shared, num_unique):
    return " ".join(
        [
            *(f"w{n}" for n in range(num_shared)),
            *(f"own{node}x{n}" for n in range(num_unique)),
        ]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(_BLOCK_MEMBERS, min_size=1, max_size=25),
    st.sampled_from(["1/2", "2/3", "4/5", "9/10", "1"]),
)
def test_pruning_preserves_all_similar_pairs(members, threshold):
    rows = [
        member
        | {
            "node": node,
            "component": node,
            "text": make_overlapping_text(node, member["common"], member["own"]),
        }
        for node, member in enumerate(members)
    ]

    def is_match(a, b):
        is_candidate = (
            a["is_left"] > b["is_left"]
            and a["block"] == b["block"]
            and set(a["buckets"]) & set(b["buckets"])
        )
        left = set(a["text"].split())
        right = set(b["text"].split())
        return is_candidate and Fraction(
            len(left & right), len(left | right)
        ) >= Fraction(threshold)

    expected = {
        (a["node"], b["node"]) for a, b in product(rows, rows) if is_match(a, b)
    }
    assert (
        find_linked_pairs(rows, JaccardSimilarity(1, float(Fraction(threshold))))
        == expected
    )


def test_pairs_exactly_at_unique_word_bound_are_not_pruned():
    texts = [
        make_overlapping_text(node, 8, num_unique)
        for node, num_unique in enumerate([1, 1, 2, 0, 3])
    ]
    pairs = find_linked_pairs(make_single_block(texts), JaccardSimilarity(1, 0.8))
    assert {pair for pair in pairs if pair[0] < pair[1]} == {
        (0, 1),
        (0, 3),
        (1, 3),
        (2, 3),
    }


def test_templated_pages_are_compared_only_when_content_is_similar(monkeypatch):
    compared = []
    original_overlaps = similarity._ShingleSets.overlaps

    def spy_overlaps(shingle_sets, left_indices, right_indices):
        compared.extend(left_indices)
        return original_overlaps(shingle_sets, left_indices, right_indices)

    monkeypatch.setattr(similarity._ShingleSets, "overlaps", spy_overlaps)
    pages = [
        f"{random_text(120, 'template')} {make_overlapping_text(node, 0, 20)}"
        for node in range(300)
    ]
    assert find_linked_pairs(
        make_single_block([*pages, f"{pages[5]} again"]), JaccardSimilarity()
    ) == {(5, 300), (300, 5)}
    assert len(compared) == 2
