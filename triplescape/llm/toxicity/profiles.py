"""Per-document training profiles: votes, hashed terms and sample weights, without the raw text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import to_list_array
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns
from triplescape.llm.common.corpus import (
    binary_labels,
    doc_key,
    select_texts,
    workspace,
)
from triplescape.llm.common.minhash import MinHashLSH
from triplescape.llm.common.words import ALPHANUMERIC_TABLE, EncodedWords
from triplescape.llm.toxicity.voters import Terms, Voters
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# Two texts almost always collide in some band at Jaccard similarity 0.8, and with probability 1/125 at 0.1.
_NEAR_DUPLICATE_BANDING = MinHashLSH(shingle_words=3, bands=8, rows=3)


def build_profiles(
    documents: DataFrame, labels: DataFrame, voters: Voters
) -> DataFrame:
    """Materialize (votes, terms, label, share, labelled_share) for each document.

    A text's cluster of exact and near duplicates is its largest MinHash bucket, and `share` is the reciprocal of that
    bucket's size. Each cluster therefore has a total weight of about one, regardless of size. `labelled_share` is the
    same weight computed over labelled texts only.
    """
    texts = select_texts(documents, doc_key())
    with workspace(documents.sparkSession) as save:
        band_keys = materialize_to_parquet(
            add_batch_columns(texts, _compute_band_keys, "bands array<bigint>")
        )
        weights = materialize_to_parquet(
            _compute_duplicate_weights(
                skew_lookup_join(
                    band_keys,
                    materialize_to_parquet(binary_labels(labels, "toxic")),
                    "doc_id",
                    "left",
                )
            )
        )
        features = add_batch_columns(
            texts.drop("doc_id"),
            partial(_extract_features, voters=voters),
            "votes bigint, terms array<int>",
        )
        return save(
            skew_lookup_join(features, weights, "doc_key", like=band_keys).drop(
                "doc_key"
            )
        )


def _compute_duplicate_weights(band_keys: DataFrame) -> DataFrame:
    bucket_members = band_keys.select(
        "doc_key", "label", F.explode("bands").alias("bucket")
    )
    bucket_sizes = bucket_members.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.count("label").alias("labelled")
    )
    duplicates = skew_lookup_join(
        bucket_members.drop("label"),
        materialize_to_parquet(bucket_sizes.filter("texts > 1")),
        "bucket",
    )
    return (
        duplicates.unionByName(
            band_keys.select("doc_key", "label"), allowMissingColumns=True
        )
        .groupBy("doc_key")
        .agg(
            F.max("label").alias("label"),
            F.expr("1 / greatest(max(texts), 1) AS share"),
            F.expr("1 / greatest(max(labelled), 1) AS labelled_share"),
        )
    )


def _compute_band_keys(batch: pa.RecordBatch) -> ColumnBatch:
    keys = _NEAR_DUPLICATE_BANDING.keys(EncodedWords(batch["text"], ALPHANUMERIC_TABLE))
    return {
        "bands": to_list_array(
            keys.ravel().view(np.int64),
            np.full(len(batch), _NEAR_DUPLICATE_BANDING.bands),
        )
    }


def _extract_features(batch: pa.RecordBatch, voters: Voters) -> ColumnBatch:
    terms = Terms.of(EncodedWords(batch["text"], ALPHANUMERIC_TABLE))
    return {
        "votes": voters.votes(batch["text"], terms),
        "terms": to_list_array(terms.codes, terms.counts),
    }
