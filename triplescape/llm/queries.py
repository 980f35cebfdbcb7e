"""Corpus queries with production settings. Each takes (spark, folder), where `folder` contains Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.llm.common.similarity import JaccardSimilarity
from triplescape.llm.common.words import WORD_PATTERN
from triplescape.llm.decontamination import find_contamination
from triplescape.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from triplescape.llm.jaccard_join import jaccard_components
from triplescape.llm.line_dedup.removal import remove_common_lines
from triplescape.llm.packing import pack_documents
from triplescape.llm.periodic_runs import (
    PeriodicityRule,
    collapse_runs,
    most_repeated_run,
)
from triplescape.llm.quality_classifier import score_quality
from triplescape.llm.quality_rules import assess_quality
from triplescape.llm.substring_dedup import remove_duplicate_substrings
from triplescape.llm.token_files import read_token_files, with_crc32, write_token_files
from triplescape.llm.toxicity.classifier import fit_toxicity, score_toxicity
from triplescape.llm.warc.archives import (
    read_archives,
    resolve_revisits,
    write_archives,
)
from triplescape.runtime.scratch import ScratchFolder
from triplescape.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")

EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training. Null ids are never held out."""
    return F.expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false) AS held_out")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return LABELS.read(spark, folder).filter(~is_held_out())


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating identical payloads, and read them back."""
    archive_dir = ScratchFolder(spark).path
    write_archives(PAGES.read(spark, folder), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long paragraphs and passages that occur earlier in the corpus, and report what was removed."""
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, folder).select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    assessed = assess_quality(
        DOCUMENTS.read(spark, folder), read_training_labels(spark, folder)
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and report each document's offset and checksum."""
    token_dir = ScratchFolder(spark).path
    write_token_files(
        DOCUMENTS.read(spark, folder), token_dir, get_tokenizer_path(), EOS_TOKEN_ID
    )
    return with_crc32(read_token_files(spark, token_dir))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality. The low threshold favours keeping documents."""
    return _build_predictions(
        score_quality(
            DOCUMENTS.read(spark, folder), read_training_labels(spark, folder)
        ),
        cut_off=0.3,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = DOCUMENTS.read(spark, folder)
    return _build_predictions(
        score_toxicity(
            documents, fit_toxicity(documents, read_training_labels(spark, folder))
        ),
        cut_off=0.5,
    )


def _build_predictions(scores: DataFrame, cut_off: float) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out(),
        "score",
        (F.col("score") >= cut_off).cast("int").alias("predicted"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much benchmark text each document contains and which benchmark items it matches."""
    return find_contamination(
        DOCUMENTS.read(spark, folder), BENCHMARK.read(spark, folder)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        DOCUMENTS.read(spark, folder), JaccardSimilarity(shingle_words=3, threshold=0.9)
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into training sequences and report each chunk's position and checksum."""
    chunks = pack_documents(
        DOCUMENTS.read(spark, folder),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, its most repeated run, and checksums of all runs and the remaining words."""
    collapsed = collapse_runs(
        documents.select("doc_id", "text"), PeriodicityRule(min_words=6, min_repeats=4)
    )
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.withColumn("strongest", most_repeated_run()).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period AS exponent_milli"),
        _sha256(F.array_join(formatted_runs, "")).alias("runs_sha256"),
        _sha256(
            F.array_join(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " ")
        ).alias("collapsed_sha256"),
    )


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines found in five or more documents; report drop counts and checksums of the remaining text."""
    cleaned = remove_common_lines(
        DOCUMENTS.read(spark, folder).select("doc_id", "text"),
        min_chars=40,
        min_documents=5,
    )
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, _sha256(F.col("text")).alias("kept_sha256")
    )


def infilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents; report split points and output and restored text checksums."""
    config = InfillingConfig(percent=50, suffix_first_percent=80, seed=42)
    return fill_in_middle(
        DOCUMENTS.read(spark, folder).select("doc_id", "text"), config
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("text")).alias("output_sha256"),
        _sha256(restore_text()).alias("restored_sha256"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


COMMON_LINE_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
keyed AS MATERIALIZED (
    SELECT *, coalesce(doc_id, -9223372036854775808) AS holder, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM texts)
),
common AS (
    SELECT key, max(holder) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT row) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (holder <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (keeper IS NULL OR holder = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY row, doc_id
"""

INFILLING_REPORT_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, sha256(concat('42:', doc_id)) AS hashed,
        [('0x' || substr(hashed, start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS h,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
placed AS (
    SELECT row, kind, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded
),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
),
windows AS (SELECT DISTINCT id, words FROM ahead WHERE kind = 'item' AND len(words) = least(n, 13)),
stretches AS (
    SELECT row, i, length, words[:length] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS length FROM windows) ON length <= len(words)
    WHERE kind = 'document'
),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS items
    FROM (SELECT row, id, unnest(range(i, i + length)) AS word FROM stretches JOIN windows USING (words))
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row)
WHERE kind = 'document'
"""
