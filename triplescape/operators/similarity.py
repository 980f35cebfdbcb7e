"""Find near-duplicate subjects with an exact set similarity join using prefix filtering (Xiao et al., 2008).

Facts are sorted by ascending frequency. If two subjects must share `min_overlap` facts, their first w shared
facts lie within a prefix of length (size - min_overlap + w) of each. Only subjects that share such a signature
are compared, so facts that point to hubs, which sort last, almost never generate candidate pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.numbering import with_row_index, top_n_per_group
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join, skew_inner_join

SUBJECT_KEY = ["dataset", "s"]
FACT_KEY = ["dataset", "p", "o"]

# A subject is small if it and any match can each have at most this many unshared facts. Pairs with a small subject
# use composite (multi-fact) signatures, which are far more selective; other pairs use single-fact signatures.
_SMALL_SLACK = 4
_SIGNATURE_FACTS = 4

_FACT_FREQUENCY_ORDER = ["holders", "fact"]
_SUBJECT_COLUMNS = [*SUBJECT_KEY, "size", "spare_as_larger", "spare_as_smaller"]


def find_similar_subjects(
    triples: DataFrame,
    threshold: float | Fraction = 0.8,
    min_facts: int = 5,
    assume_distinct: bool = False,
) -> DataFrame:
    """Return all pairs of subjects within a dataset whose Jaccard similarity is at least `threshold`.

    Both need at least `min_facts` distinct (p, o). Set `assume_distinct` to skip a shuffle on deduplicated input.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    threshold = Fraction(threshold).limit_denominator(10_000)
    facts = triples.select("s", *FACT_KEY)
    facts = _filter_shared_facts(
        materialize_to_parquet(facts if assume_distinct else facts.distinct()),
        threshold,
        min_facts,
    )
    candidates = materialize_to_parquet(
        _generate_candidate_pairs(facts, threshold, min_facts)
    )
    smaller_facts = facts.select("dataset", F.col("s").alias("smaller"), "fact")
    larger_facts = facts.select("dataset", F.col("s").alias("larger"), "fact")
    return (
        skew_inner_join(candidates, smaller_facts, ["dataset", "smaller"])
        .join(larger_facts, ["dataset", "larger", "fact"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_facts"))
        .filter(
            f"shared_facts >= {_ceil_fraction_sql(threshold, 'both_sizes - shared_facts')}"
        )
        .selectExpr(
            "dataset",
            "least(smaller, larger) AS name_a",
            "greatest(smaller, larger) AS name_b",
            "shared_facts",
            "shared_facts / (both_sizes - shared_facts) AS jaccard",
        )
    )


def _ceil_fraction_sql(ratio: Fraction, expr: str) -> str:
    """Return SQL for ceil(ratio * expr), using integer arithmetic so pairs exactly at the threshold are never lost."""
    return f"(({ratio.numerator} * ({expr}) + {ratio.denominator - 1}) div {ratio.denominator})"


def _filter_shared_facts(
    facts: DataFrame, threshold: Fraction, min_facts: int
) -> DataFrame:
    """Keep facts shared by multiple subjects (`holders` > 1), for subjects with enough of them to reach the threshold.

    `spare_as_larger` and `spare_as_smaller` give how many of these may go unmatched when the subject is the larger
    or smaller of a pair. Each `fact` is encoded as an integer id to avoid shuffling its strings downstream.
    """
    subjects = facts.groupBy(*SUBJECT_KEY).agg(F.count("*").alias("size"))
    shared_facts = (
        facts.groupBy(*FACT_KEY)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_facts = materialize_to_parquet(
        shared_facts.withColumn("fact", F.monotonically_increasing_id())
    )
    facts = materialize_to_parquet(
        skew_lookup_join(facts, shared_facts, FACT_KEY).select(
            *SUBJECT_KEY, *_FACT_FREQUENCY_ORDER
        )
    )
    subjects = materialize_to_parquet(
        facts.groupBy(*SUBJECT_KEY)
        .agg(F.count("*").alias("shareable"))
        .join(subjects, SUBJECT_KEY)
        .selectExpr(
            *SUBJECT_KEY,
            "size",
            f"shareable - {_ceil_fraction_sql(threshold, 'size')} AS spare_as_larger",
            f"shareable - {_ceil_fraction_sql(2 * threshold / (1 + threshold), 'size')} AS spare_as_smaller",
        )
        .filter(f"size >= {min_facts} AND spare_as_larger >= 0")
    )
    return materialize_to_parquet(skew_lookup_join(facts, subjects, SUBJECT_KEY))


def _generate_candidate_pairs(
    facts: DataFrame, threshold: Fraction, min_facts: int
) -> DataFrame:
    """Return the distinct (smaller, larger) subject pairs that share a signature and pass the size filter."""
    is_small = f"{_ceil_fraction_sql(1 / threshold - 1, 'size')} <= {_SMALL_SLACK}"
    can_match_small = f"{_ceil_fraction_sql(1 - threshold, 'size')} <= {_SMALL_SLACK}"
    width = min(_SIGNATURE_FACTS, math.ceil(threshold * min_facts))
    signatures = materialize_to_parquet(
        _build_composite_signatures(facts.filter(can_match_small), width)
        .withColumn("indexed", F.expr(is_small))
        .unionByName(
            _build_single_signatures(facts.filter(f"NOT ({is_small})")).withColumn(
                "indexed", F.lit(True)
            )
        )
    )
    join_key = ["dataset", "signature"]
    smaller = signatures.filter("indexed AND missed <= spare_as_smaller").selectExpr(
        *join_key, "s AS smaller", "size AS low"
    )
    larger = signatures.filter("missed <= spare_as_larger").selectExpr(
        *join_key, "s AS larger", "size AS high"
    )
    return (
        skew_inner_join(smaller, larger, join_key)
        .filter(
            f"(low < high OR (low = high AND smaller < larger)) AND low >= {_ceil_fraction_sql(threshold, 'high')}"
        )
        .selectExpr("dataset", "smaller", "larger", "low + high AS both_sizes")
        .distinct()
    )


def _build_single_signatures(facts: DataFrame) -> DataFrame:
    """Build one signature per fact; `missed` counts the facts skipped if it is the first one a pair shares."""
    ranked_facts = with_row_index(
        facts, order=_FACT_FREQUENCY_ORDER, within=SUBJECT_KEY, name="missed"
    )
    return ranked_facts.select(
        *_SUBJECT_COLUMNS, "missed", F.xxhash64("fact").alias("signature")
    )


def _build_composite_signatures(facts: DataFrame, width: int) -> DataFrame:
    """Build one signature per combination of `width` prefix facts; `missed` counts the facts it skips."""
    prefix_facts = top_n_per_group(
        facts, _SMALL_SLACK + width, order=_FACT_FREQUENCY_ORDER, within=SUBJECT_KEY
    )
    hashes = F.sort_array(
        F.collect_list(F.struct("place", F.xxhash64("fact").alias("hash")))
    )["hash"]
    positions = [str(position) for position in range(_SMALL_SLACK + width)]
    combinations_sql = ", ".join(
        f"array({', '.join(combination)})"
        for combination in combinations(positions, width)
    )
    return (
        prefix_facts.groupBy(*_SUBJECT_COLUMNS)
        .agg(hashes.alias("hashes"))
        .withColumn("choice", F.expr(f"explode(array({combinations_sql}))"))
        .withColumn("missed", F.expr(f"bigint(choice[{width - 1}] - {width - 1})"))
        .filter("missed <= spare_as_larger")
        .selectExpr(
            *_SUBJECT_COLUMNS,
            "missed",
            "xxhash64(transform(choice, place -> hashes[place])) AS signature",
        )
    )
