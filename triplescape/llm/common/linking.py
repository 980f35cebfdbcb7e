"""Cluster candidate buckets into connected components of verified similar texts, without enumerating all pairs.

Every bucket has a leader, and each text is first compared with its primary leader (`chief`), the highest-ranked
leader among its buckets. This resolves a near-duplicate cluster of any size with one comparison per text. Only
bucket members that are still in different components are then compared pairwise, in size-bounded blocks. A pair
is skipped only if it is already connected, so the components match those from comparing all candidate pairs.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplescape.llm.common.batches import map_partitions
from triplescape.llm.common.components import connected_components
from triplescape.llm.common.filters import bloom_filtered_lookup
from triplescape.llm.common.similarity import (
    JaccardSimilarity,
    verified_links,
    verified_pairs,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions
from triplescape.runtime.skew import skew_lookup_join

TEXTS_PER_CHUNK_CONF = "spark.triplescape.llm.textsPerLane"

_EDGE_SCHEMA = "src bigint, dst bigint"

# Texts are weighted by size in units of this many bytes, which bounds both a chunk's memory and its pair count.
_TEXT_UNIT_BYTES = 1024

_NODE_BYTES = 8


class DistinctTexts(NamedTuple):
    """`nodes` is materialized, with one row per distinct text. `rows` scans (node, text), including duplicates."""

    nodes: DataFrame
    rows: DataFrame


def deduplicate_texts(rows: DataFrame, *aggregates: Column) -> DistinctTexts:
    """Deduplicate (digest, text) rows into nodes (digest, copies, *aggregates, node) without shuffling the text.

    The node ID is the first half of the digest, so a scan can derive it without a join. If the first halves of two
    digests collide, which affects about 500 in 10^11 texts, the second half is used instead.
    """

    def digest_to_bigint(start: int, length: int) -> Column:
        return F.conv(F.hex(F.substring("digest", start, length)), 16, -10).cast(
            "bigint"
        )

    nodes, node_id = materialize_to_parquet(
        rows.groupBy("digest").agg(F.count("*").alias("copies"), *aggregates)
    ), digest_to_bigint(1, _NODE_BYTES)
    if colliding_ids := [
        value
        for value, _ in nodes.groupBy(node_id).count().filter("count > 1").collect()
    ]:
        node_id = F.when(node_id.isin(colliding_ids), digest_to_bigint(9, 8)).otherwise(
            node_id
        )
    return DistinctTexts(
        nodes.withColumn("node", node_id), rows.select(node_id.alias("node"), "text")
    )


def find_duplicate_components(
    texts: DistinctTexts, postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the nodes that have an exact or near duplicate, labeled with their `component`.

    `postings` has columns (bucket, node, probes, listed). Two nodes are a candidate pair if one probes a bucket
    in which the other is indexed (`listed`).
    """
    members = _with_bucket_leaders(postings)
    candidate_texts = _fetch_texts(members, texts)
    primary_leaders = materialize_to_parquet(
        members.filter("node <> leader")
        .groupBy("node")
        .agg(F.max_by("leader", "standing").alias("chief"))
    )
    initial_labels = connected_components(
        _links(_build_leader_comparisons(primary_leaders), candidate_texts, similarity)
    )
    additional_edges = _links(
        _build_unresolved_comparisons(members, primary_leaders, initial_labels),
        candidate_texts,
        similarity,
    )
    labels = connected_components(
        additional_edges.union(initial_labels.filter("node <> component"))
    )
    duplicates = texts.nodes.join(labels, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    return materialize_to_parquet(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )


def find_similar_pairs(
    texts: DistinctTexts, postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return all similar candidate pairs (src, dst, jaccard) with src < dst, for when components are not enough."""
    members = _with_bucket_leaders(postings)
    roles = members.selectExpr(
        "*", "stack(2, true, probes, false, listed) AS (is_left, applies)"
    ).filter("applies")
    sides = roles.groupBy(F.col("leader").alias("job"), "is_left", "node").agg(
        F.collect_set("bucket").alias("buckets")
    )
    blocks = _build_comparison_blocks(
        sides.withColumn("component", F.col("node")), _fetch_texts(members, texts)
    )
    pairs = map_partitions(
        blocks,
        partial(verified_pairs, similarity=similarity),
        f"{_EDGE_SCHEMA}, jaccard double",
    )
    return pairs.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "jaccard"
    ).distinct()


def _fetch_texts(members: DataFrame, texts: DistinctTexts) -> DataFrame:
    """Materialize (node, text, size) for the bucket members. No other texts are ever fetched."""
    member_texts = bloom_filtered_lookup(
        texts.rows,
        materialize_to_parquet(members.select("node").distinct()),
        "node",
        "left_semi",
    )
    return materialize_to_parquet(
        member_texts.dropDuplicates(["node"]).withColumn("size", F.octet_length("text"))
    )


def _with_bucket_leaders(postings: DataFrame) -> DataFrame:
    """Return the postings of buckets with candidate pairs, adding the bucket's `leader` and its score (`standing`).

    The leader is the node with the most postings, since an original text overlaps more with its variants than they
    do with each other.
    """
    posting_count = F.count("*").over(Window.partitionBy("node"))
    postings = materialize_to_parquet(
        postings.withColumn("standing", F.shiftleft(posting_count, 32) + F.hash("node"))
    )
    buckets = postings.groupBy("bucket").agg(
        F.max_by("node", "standing").alias("leader"),
        F.max("standing").alias("standing"),
        F.expr(
            "bool_or(probes) AND bool_or(listed) AND min(node) < max(node) AS has_pairs"
        ),
    )
    leaders = materialize_to_parquet(buckets.filter("has_pairs").drop("has_pairs"))
    return materialize_to_parquet(
        skew_lookup_join(postings.drop("standing"), leaders, "bucket")
    )


def _build_leader_comparisons(primary_leaders: DataFrame) -> DataFrame:
    pairs = primary_leaders.selectExpr(
        "chief AS job", "explode(array(chief, node)) AS node"
    ).distinct()
    return pairs.selectExpr(
        "job",
        "node = job AS is_left",
        "node",
        "node AS component",
        "array(0L) AS buckets",
    )


def _build_unresolved_comparisons(
    members: DataFrame, primary_leaders: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the sides of two jobs per leader, covering every candidate pair with a node outside its component.

    Job 1 compares probing nodes outside the component with all nodes, in both directions; the reverse direction is
    encoded as the bitwise complement of the bucket ID. In job 2, nodes inside the component probe the remaining
    outside nodes, which are therefore never compared with each other.
    """
    labeled_members = members.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    buckets = labeled_members.join(primary_leaders, "node", "left").groupBy("bucket")
    buckets = buckets.agg(
        F.expr("min(component) FILTER (WHERE node = leader) AS led"),
        F.expr("min(component) FILTER (WHERE node <> leader) AS lowest"),
        F.expr("max(component) FILTER (WHERE node <> leader) AS highest"),
        F.expr("bool_and(node = leader OR chief = leader) AS all_met_leader"),
    )
    unresolved_buckets = materialize_to_parquet(
        buckets.filter(
            "lowest < highest OR lowest <> led AND NOT all_met_leader"
        ).select("bucket", "led")
    )
    unresolved_members = skew_lookup_join(
        labeled_members, unresolved_buckets, "bucket", like=members
    ).withColumn("inside", F.expr("component = led"))
    nodes = unresolved_members.groupBy("leader", "node", "component", "inside").agg(
        F.expr("collect_set(bucket) FILTER (WHERE probes) AS probed"),
        F.expr("collect_set(bucket) FILTER (WHERE listed) AS listing"),
    )
    roles_expr = """stack(4,
        1, true, if(inside OR size(probed) = 0, NULL, probed || transform(listing, bucket -> ~bucket)),
        1, false, if(inside, listing || transform(probed, bucket -> ~bucket), listing),
        2, true, if(inside, probed, NULL),
        2, false, if(inside OR size(probed) > 0, NULL, listing)
    ) AS (job, is_left, buckets)"""
    sides = nodes.selectExpr("leader", "node", "component", roles_expr).filter(
        "size(buckets) > 0"
    )
    return sides.selectExpr(
        "xxhash64(leader, job) AS job", "is_left", "node", "component", "buckets"
    )


def _links(
    sides: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    return map_partitions(
        _build_comparison_blocks(sides, texts),
        partial(verified_links, similarity=similarity),
        _EDGE_SCHEMA,
    )


def _build_comparison_blocks(sides: DataFrame, texts: DataFrame) -> DataFrame:
    """Split both sides of each job into chunks and co-locate every left/right pair of chunks as one block.

    Each text is replicated once per chunk of the opposite side, so chunks are as large as memory allows. A job's
    blocks are assigned to consecutive partitions.
    """
    spark = sides.sparkSession
    chunk_size = int(spark.conf.get(TEXTS_PER_CHUNK_CONF, "512"))
    num_partitions = get_shuffle_partitions(spark)
    sides = materialize_to_parquet(
        sides.join(
            texts.select(
                "node", F.ceil(F.col("size") / _TEXT_UNIT_BYTES).alias("units")
            ),
            "node",
        )
    )
    job_sizes = sides.groupBy("job").agg(
        F.expr("sum(units) FILTER (WHERE is_left) AS left_units"),
        F.expr("sum(units) FILTER (WHERE NOT is_left) AS right_units"),
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )
    chunk_count_exprs = (
        f"least(ceil({side}_units / {chunk_size}), {side}_rows) AS {side}s"
        for side in ("left", "right")
    )
    chunk_counts = materialize_to_parquet(
        job_sizes.filter("left_rows > 0 AND right_rows > 0").selectExpr(
            "job", *chunk_count_exprs
        )
    )
    replicated = skew_lookup_join(sides, chunk_counts, "job").selectExpr(
        "*",
        "pmod(xxhash64(node), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0L, if(is_left, rights, lefts) - 1)) AS other",
    )
    block_index_expr = "if(is_left, own * rights + other, other * rights + own)"
    partition_exprs = [
        f"xxhash64(job, {block_index_expr}) AS block",
        f"int(pmod(hash(job) + {block_index_expr}, {num_partitions})) AS task",
    ]
    blocks = replicated.join(texts, "node").selectExpr(
        *partition_exprs, "is_left", "node", "component", "buckets", "text"
    )
    return blocks.repartitionById(num_partitions, "task").sortWithinPartitions("block")
