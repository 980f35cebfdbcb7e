"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet tables that also holds the labels
and the benchmark. All stages except the last preserve the columns of `docs`, regardless of their names, and pass
null values through. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.llm.common.corpus import workspace
from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.common.words import WORD_PATTERN
from triplescape.llm.decontamination import drop_contaminated
from triplescape.llm.jaccard_join import drop_near_duplicates
from triplescape.llm.packing import pack_documents
from triplescape.llm.quality_rules import filter_low_quality
from triplescape.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    get_tokenizer_path,
    read_training_labels,
)
from triplescape.llm.substring_dedup import remove_duplicate_substrings
from triplescape.runtime.scratch import scratch_scope
from triplescape.runtime.session import build_session

NEAR_DUPLICATE = JaccardSimilarity(shingle_words=5, threshold=0.8)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_low_quality(docs, read_training_labels(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of exact and near duplicates.

    Texts without words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that duplicate earlier ones, and drop documents this leaves without words.

    `n_chars` is recomputed for modified texts. Null and empty texts are unchanged, and duplicate rows get the
    same edits.
    """
    passthrough_struct = F.struct("*").dropFields("text").alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", passthrough_struct), similarity=NEAR_DUPLICATE
    )
    is_modified = F.col("n_removed_words") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_modified, F.length("text")).otherwise(
            F.col("row.n_chars")
        ),
    }
    output_columns = (
        updated_columns.get(name, F.col("row")[name]).alias(name)
        for name in docs.columns
    )
    return deduped_df.filter(~is_modified | F.col("text").rlike(WORD_PATTERN)).select(
        *output_columns
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token ids a position in a training sequence.

    Every row is packed, even if its id is null or duplicated. A null or empty text produces only the EOS token.
    """
    return pack_documents(
        docs, get_tokenizer_path(), EOS_TOKEN_ID, SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


@scratch_scope()
def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed pieces of training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
