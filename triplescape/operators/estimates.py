"""Low-cost profiling of very large inputs. Shuffle size does not grow with the number of entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.triples import explode_mentions
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join


def estimate_entity_counts(triples: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact triple counts and approximate entity counts per predicate and per dataset (`is_total` rows).

    HyperLogLog sketches of 2^`precision` registers are built once per predicate and merged for the totals.
    The default precision has a standard error of 0.8%.
    """
    # Hash the names first because the sketch would skip empty strings.
    predicate_sketches = (
        explode_mentions(triples)
        .groupBy("dataset", "p")
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg(F.xxhash64("name"), precision).alias("sketch"),
        )
    )
    return (
        predicate_sketches.withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy("dataset", "is_total", F.expr("if(is_total, '', p)").alias("p"))
        .agg(
            F.expr("sum(mentions) div 2").alias("triples"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities"),
        )
    )


def find_hub_entities(
    triples: DataFrame, min_share: float = 0.005, num_buckets: int = 8192
) -> DataFrame:
    """Find the names that account for at least `min_share` of their dataset's mentions, with their `mentions` count.

    The first pass counts mentions per hash bucket instead of per name. A hub's bucket always reaches the threshold,
    and at most 1 / `min_share` buckets can, so the second pass counts only the few names in those buckets.
    There are no false negatives.
    """
    bucketed = explode_mentions(triples).select(
        "dataset", "name", F.pmod(F.xxhash64("name"), num_buckets).alias("bucket")
    )
    bucket_counts = bucketed.groupBy("dataset", "bucket").count()
    thresholds = bucket_counts.groupBy("dataset").agg(
        (F.sum("count") * F.lit(str(min_share)).cast("decimal(12,10)")).alias("bar")
    )
    candidate_buckets = materialize_to_parquet(
        bucket_counts.join(thresholds, "dataset").filter("count >= bar").drop("count")
    )
    return (
        skew_lookup_join(bucketed, candidate_buckets, ["dataset", "bucket"])
        .groupBy("dataset", "name", "bar")
        .agg(F.count("*").alias("mentions"))
        .filter("mentions >= bar")
        .drop("bar")
    )
