"""Predicate profiling reports that help curators decide which predicates to draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.canvas import canvas_side, default_iterations, ideal_distance
from triplescape.functions.columns import seeded_hash
from triplescape.functions.lines import is_triple, triple_fields
from triplescape.operators.catalog import filter_by_catalog, with_kept_flag
from triplescape.operators.numbering import top_n_per_group
from triplescape.operators.triples import get_distinct_entities, explode_mentions, parse
from triplescape.runtime.scratch import materialize_to_parquet

PREDICATE_KEY = ["dataset", "p"]


def count_object_usage(triples: DataFrame) -> DataFrame:
    """Count triples per predicate and object as `n`; `is_subject` flags objects that are also subjects in the dataset."""
    subjects = (
        triples.select("dataset", F.col("s").alias("o"))
        .distinct()
        .withColumn("is_subject", F.lit(True))
    )
    object_counts = triples.groupBy(*PREDICATE_KEY, "o").agg(F.count("*").alias("n"))
    return object_counts.join(subjects, ["dataset", "o"], "left").fillna(
        {"is_subject": False}
    )


def profile_predicates(triples: DataFrame) -> DataFrame:
    """Compute per-predicate statistics that distinguish entity links from literal values.

    `link_share` is the fraction of the predicate's triples whose object is also a subject in the dataset, and
    `max_objects` is its maximum number of distinct objects per subject.
    """
    objects_per_subject = (
        triples.select(*PREDICATE_KEY, "s", "o")
        .distinct()
        .groupBy(*PREDICATE_KEY, "s")
        .count()
    )
    subject_stats = objects_per_subject.groupBy(*PREDICATE_KEY).agg(
        F.count("*").alias("subjects"),
        F.sum("count").alias("pairs"),
        F.max("count").alias("max_objects"),
    )
    object_stats = (
        count_object_usage(triples)
        .groupBy(*PREDICATE_KEY)
        .agg(
            F.sum("n").alias("triples"),
            F.count("*").alias("objects"),
            F.expr("sum(n * int(is_subject)) / sum(n)").alias("link_share"),
            F.expr("sum(n * char_length(o)) / sum(n)").alias("mean_object_length"),
        )
    )
    return object_stats.join(subject_stats, PREDICATE_KEY).select(
        *PREDICATE_KEY,
        "triples",
        "subjects",
        "objects",
        "pairs",
        "max_objects",
        "link_share",
        "mean_object_length",
    )


def get_top_objects(triples: DataFrame, n: int = 5) -> DataFrame:
    """Return each predicate's `n` most frequent objects, with their share of its triples."""
    object_counts = triples.groupBy(*PREDICATE_KEY, "o").agg(
        F.count("*").alias("triples")
    )
    totals = object_counts.groupBy(*PREDICATE_KEY).agg(F.sum("triples").alias("total"))
    top_objects = top_n_per_group(
        object_counts, n, order=[F.desc("triples"), "o"], within=PREDICATE_KEY
    )
    return top_objects.join(totals, PREDICATE_KEY).selectExpr(
        *PREDICATE_KEY, "place", "o", "triples", "triples / total AS share"
    )


def sample(triples: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of up to `n` lines per predicate, with the `population` size."""
    populations = triples.groupBy(*PREDICATE_KEY).agg(F.count("*").alias("population"))
    sampled = top_n_per_group(
        triples,
        n,
        order=[seeded_hash(seed, "sample", "line_id"), "line_id"],
        within=PREDICATE_KEY,
    )
    return sampled.join(populations, PREDICATE_KEY).select(
        "line_id", "dataset", "s", "p", "o", "population"
    )


def compute_drop_impact(kept_triples: DataFrame) -> DataFrame:
    """For each predicate, compute the edges and entities lost by dropping it, and the resulting canvas size."""
    only_predicate = F.when(F.count("*") == 1, F.max("p")).alias("p")
    per_entity = (
        explode_mentions(kept_triples)
        .select("dataset", "name", "p")
        .distinct()
        .groupBy("dataset", "name")
    )
    entity_counts = materialize_to_parquet(
        per_entity.agg(only_predicate)
        .groupBy(*PREDICATE_KEY)
        .agg(F.count("*").alias("lost_entities"))
    )
    totals = entity_counts.groupBy("dataset").agg(
        F.sum("lost_entities").alias("entities")
    )
    return (
        kept_triples.groupBy(*PREDICATE_KEY)
        .agg(F.count("*").alias("lost_edges"))
        .join(entity_counts, PREDICATE_KEY, "left")
        .fillna({"lost_entities": 0})
        .join(totals, "dataset")
        .selectExpr(
            *PREDICATE_KEY,
            "lost_edges",
            "lost_entities",
            "entities - lost_entities AS entities_left",
        )
        .withColumn("side_left", canvas_side("entities_left"))
    )


def forecast_canvas(
    lines: DataFrame, catalog: DataFrame, coefficient: float
) -> DataFrame:
    """Compute the graph size and layout parameters per dataset, including datasets with no valid or kept triples."""
    _, predicate, _ = triple_fields("line")
    predicate_counts = lines.groupBy(
        "dataset", F.when(is_triple("line"), predicate).alias("p")
    ).count()
    triple_counts = (
        with_kept_flag(predicate_counts, catalog)
        .groupBy("dataset")
        .agg(
            F.expr("sum(if(p IS NOT NULL, count, 0))").alias("triples"),
            F.expr("sum(if(p IS NOT NULL AND kept, count, 0))").alias("edges"),
        )
    )
    entity_counts = (
        get_distinct_entities(filter_by_catalog(parse(lines), catalog))
        .groupBy("dataset")
        .agg(F.count("*").alias("entities"))
    )
    return (
        triple_counts.join(entity_counts, "dataset", "left")
        .fillna({"entities": 0})
        .withColumns(
            {"side": canvas_side("entities"), "rounds": default_iterations("entities")}
        )
        .withColumn(
            "ideal_distance", ideal_distance("side", "side", "entities", coefficient)
        )
    )


def find_redundant_predicates(triples: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find predicates `q` that duplicate (`same`) or reverse (`inverse`) at least `min_share` of the entity pairs of `p`.

    Each entity pair is aggregated to the set of predicates linking it, with at most two entries per predicate,
    one per direction. Few distinct sets occur, so predicates are matched once per set instead of once per pair.
    """
    usage = F.struct("p", (F.col("s") < F.col("o")).alias("forward"))
    usage_sets = materialize_to_parquet(
        triples.filter(F.col("s") != F.col("o"))
        .groupBy("dataset", F.least("s", "o"), F.greatest("s", "o"))
        .agg(F.sort_array(F.collect_set(usage)).alias("usages"))
        .groupBy("dataset", "usages")
        .count()
    )
    exploded_usages = usage_sets.select("*", F.inline("usages"))
    totals = exploded_usages.groupBy(*PREDICATE_KEY).agg(F.sum("count").alias("pairs"))
    direction = F.when(F.col("forward") == F.col("other.forward"), "same").otherwise(
        "inverse"
    )
    return (
        exploded_usages.withColumn(
            "other", F.explode(F.array_remove("usages", F.struct("p", "forward")))
        )
        .groupBy(
            *PREDICATE_KEY, F.col("other.p").alias("q"), direction.alias("direction")
        )
        .agg(F.sum("count").alias("shared_pairs"))
        .join(totals, PREDICATE_KEY)
        .filter(F.col("shared_pairs") >= min_share * F.col("pairs"))
        .selectExpr(
            *PREDICATE_KEY,
            "q",
            "direction",
            "shared_pairs",
            "shared_pairs / pairs AS share",
        )
    )
