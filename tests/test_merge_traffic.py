"""Tests for the volume of fact text shuffled when merging entity names."""

import random

from tests.support import create_df, jobs_of, collect_sorted_rows, shuffle_write_bytes
from triplescape.operators.merging import find_replacements


def test_encoding_long_facts_as_ids_bounds_shuffle_bytes(spark):
    # Use random predicates so they compress poorly. Each pair of subjects shares five facts, and one has a sixth.
    rng = random.Random(0)
    num_groups = 200
    predicate_length = 2000
    facts = [
        (group, rng.randbytes(predicate_length // 2).hex())
        for group in range(num_groups)
        for _ in range(5)
    ]
    rows = [("d", f"{prefix}{group}", p, "o") for prefix in "ab" for group, p in facts]
    rows += [("d", f"a{group}", "p", f"o{group}") for group in range(num_groups)]
    triples_df = create_df(spark, "dataset string, s string, p string, o string", rows)
    with jobs_of(spark) as job_ids:
        replacements = collect_sorted_rows(find_replacements(triples_df))
    assert replacements == sorted(
        ("d", f"b{group}", f"a{group}") for group in range(num_groups)
    )
    assert shuffle_write_bytes(spark, job_ids) < 3 * 2 * len(facts) * predicate_length
