"""Tests for each pipeline stage using synthetic documents with known defects."""

import pyarrow.parquet as pq

from corpus_pipeline import STAGES
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    apply_random_edits,
    random_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import arrow_table, collect_sorted_rows
from triplescape.llm.queries import DOCUMENTS
from triplescape.runtime.scratch import materialize_to_parquet


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {
        doc_id: f"{random_text(100 + doc_id, doc_id)}\n{random_text(100, -doc_id - 0.5)}"
        for doc_id in range(100)
    }
    low_quality = {
        doc_id: "### ".join(words(100, doc_id)).upper() for doc_id in range(100, 106)
    } | {106: None, 107: "", 108: "so " * 90}
    duplicates = {200: clean[0], 201: apply_random_edits(clean[1].split(), 2, 0)}
    partial_duplicates = {
        300: f"{random_text(200, 300)}\n{random_text(102, 2)}",
        301: f"{random_text(103, 3)}\n{random_text(104, 4)}",
    }
    contaminated = {400: f"{random_text(200, 400)} {random_text(20, 'item')}"}
    rows = [
        *(clean | low_quality | duplicates | partial_duplicates | contaminated).items(),
        (5, clean[5]),
        (None, random_text(200, "no id")),
    ]
    labels = [(doc_id, int(doc_id not in low_quality), 0) for doc_id, _ in rows]
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    pq.write_table(
        arrow_table(BENCHMARK_SCHEMA, [(1, random_text(20, "item"))]),
        tmp_path / "benchmark.parquet",
    )

    documents_df = create_df_with_conflicting_columns(
        spark,
        DOCUMENTS.columns,
        [(doc_id, text, None, "web", -1) for doc_id, text in rows],
    )
    outputs, removed_ids_by_stage = [documents_df], []
    for _, stage in STAGES:
        outputs.append(materialize_to_parquet(stage(spark, outputs[-1], str(tmp_path))))
        removed_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in outputs[-2]
                .select("doc_id")
                .exceptAll(outputs[-1].select("doc_id"))
                .collect()
            }
        )
    assert removed_ids_by_stage == [
        set(low_quality),
        {*duplicates, 5},
        {301},
        {400},
        set(),
    ]
    assert all(output.dtypes == documents_df.dtypes for output in outputs[:-1])
    modified_df = (
        outputs[-2]
        .filter("n_chars >= 0")
        .select("doc_id", "text", "source", "n_chars", "row")
    )
    assert collect_sorted_rows(modified_df) == [
        (300, random_text(200, 300), "web", len(random_text(200, 300)), "extra")
    ]
