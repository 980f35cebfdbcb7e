"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty datasets."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import edge_case_documents, sort_rows, words
from tests.support import DuckDBTables, arrow_table
from triplescape.llm import queries


def fetch_documents(tables):
    return tables.rows("SELECT doc_id, text FROM documents")


def tokenize_documents(tables):
    documents = fetch_documents(tables)
    encoded = brute_force.token_ids(
        [text for _, text in documents], queries.get_tokenizer_path()
    )
    return [
        (doc_id, token_ids)
        for (doc_id, _), token_ids in zip(documents, encoded, strict=True)
    ]


def warc_round_trip(tables):
    tables.assert_same(
        "SELECT page_id, payload_bytes, record_type, refers_to FROM result",
        """SELECT page_id, strlen(payload), if(page_id IS NOT DISTINCT FROM last, 'response', 'revisit'),
            nullif(last, page_id)
        FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last
            FROM pages)""",
    )


def deduplicated_texts(tables):
    tables.assert_same("SELECT doc_id FROM result", "SELECT doc_id FROM documents")
    if tables.lifelike:
        remaining_words = {
            doc_id: brute_force.words_of(text)
            for doc_id, text in tables.rows("SELECT doc_id, text FROM result")
        }
        assert remaining_words == brute_force.words_after_dedup(
            fetch_documents(tables), 50
        )
        tables.assert_none(
            "FROM result ANTI JOIN documents USING (doc_id, text) WHERE n_removed_words = 0"
        )


def quality_verdicts(tables):
    expected = [
        (doc_id, *brute_force.rule_statistics(text))
        for doc_id, text in fetch_documents(tables)
    ]
    assert sort_rows(
        tables.rows("SELECT * EXCLUDE (kept, anomaly_score) FROM result")
    ) == sort_rows(expected)
    if tables.lifelike:
        from_clause = "result JOIN labels USING (doc_id) WHERE NOT base_failed"
        keep_rate_by_label = dict(
            tables.rows(
                f"SELECT quality, avg(kept::INT) FROM {from_clause} GROUP BY quality"
            )
        )
        assert keep_rate_by_label[0] <= 0.05 and keep_rate_by_label[1] >= 0.99


def token_file_index(tables):
    expected = [
        (doc_id, len(token_ids), brute_force.checksum(token_ids))
        for doc_id, token_ids in tokenize_documents(tables)
    ]
    assert sort_rows(
        tables.rows("SELECT doc_id, n_tokens, ids_crc32 FROM result")
    ) == sort_rows(expected)
    tables.assert_none(
        "FROM result QUALIFY start + n_tokens <> sum(n_tokens) OVER (ORDER BY doc_id, start)"
    )


def _assert_predictions(tables, label_col, threshold):
    tables.assert_same("SELECT doc_id FROM result", "SELECT doc_id FROM documents")
    for doc_id, is_held_out, score, predicted in tables.rows("FROM result"):
        assert is_held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    if tables.lifelike:
        accuracy_sql = f"SELECT avg((predicted = {label_col})::INT) FROM result JOIN labels USING (doc_id) WHERE held_out"
        assert tables.row(accuracy_sql)[0] >= 0.95


def quality_scores(tables):
    _assert_predictions(tables, "quality", 0.3)


def toxicity_scores(tables):
    _assert_predictions(tables, "toxic", 0.5)
    if tables.lifelike:
        count_exprs = "sum(predicted * toxic), sum(predicted * (1 - toxic)), sum(toxic)"
        true_positives, false_positives, num_toxic = tables.row(
            f"SELECT {count_exprs} FROM result JOIN labels USING (doc_id) WHERE held_out"
        )
        assert 3 * true_positives >= 2 * num_toxic and false_positives == 0


def contamination_report(tables):
    tables.assert_same("FROM result", queries.CONTAMINATION_REPORT_SQL)


def near_duplicate_components(tables):
    expected = brute_force.jaccard_components(fetch_documents(tables), 3, 0.9)
    assert sort_rows(tables.rows("FROM result")) == sort_rows(expected)


def _assert_packing_efficiency(tables):
    end_offset_expr = 'sum(length) OVER (PARTITION BY sequence_id ORDER BY "offset")'
    tables.assert_none(
        f'FROM result QUALIFY "offset" + length <> {end_offset_expr} OR {end_offset_expr} > 4096'
    )
    if tables.lifelike:
        assert (
            tables.row(
                "SELECT count(DISTINCT sequence_id) / (sum(length) / 4096) FROM result"
            )[0]
            < 1.02
        )


def packing_plan(tables):
    chunks = [
        (doc_id, start, token_ids[start : start + 4096])
        for doc_id, token_ids in tokenize_documents(tables)
        for start in range(0, len(token_ids), 4096)
    ]
    expected = [
        (doc_id, start // 4096, start, len(token_ids), brute_force.checksum(token_ids))
        for doc_id, start, token_ids in chunks
    ]
    assert sort_rows(row[:5] for row in tables.rows("FROM result")) == sort_rows(
        expected
    )
    _assert_packing_efficiency(tables)


def common_line_report(tables):
    tables.assert_same("FROM result", queries.COMMON_LINE_REPORT_SQL)


def infilling_report(tables):
    tables.assert_same("FROM result", queries.INFILLING_REPORT_SQL)


def pipeline(tables):
    _assert_packing_efficiency(tables)
    if tables.lifelike:
        from_clause = "result JOIN documents USING (doc_id) WHERE piece = 0"
        num_documents, num_distinct_texts = tables.row(
            f"SELECT count(*), count(DISTINCT text) FROM {from_clause}"
        )
        assert num_documents == num_distinct_texts > 0.7 * len(fetch_documents(tables))


CHECKS = {
    corpus_pipeline.run: pipeline,
    queries.warc_round_trip: warc_round_trip,
    queries.deduplicated_texts: deduplicated_texts,
    queries.quality_verdicts: quality_verdicts,
    queries.token_file_index: token_file_index,
    queries.quality_scores: quality_scores,
    queries.toxicity_scores: toxicity_scores,
    queries.contamination_report: contamination_report,
    queries.near_duplicate_components: near_duplicate_components,
    queries.packing_plan: packing_plan,
    queries.common_line_report: common_line_report,
    queries.infilling_report: infilling_report,
}


@pytest.fixture(scope="module")
def corpora(sample_tables, tmp_path_factory):
    edge_case_rows = {
        queries.DOCUMENTS: [
            (doc_id, text, None, None, None) for doc_id, text in edge_case_documents()
        ],
        queries.LABELS: [
            (7, 1, 0),
            (7, 1, 0),
            (8, 0, 1),
            (9, None, None),
            (None, 1, 1),
            (404, 0, 0),
        ],
        queries.PAGES: [
            (page_id, None, text) for page_id, text in edge_case_documents()
        ],
        queries.BENCHMARK: [
            (1, " ".join(words(30_000, 7)[-40:])),
            (2, "A b"),
            (2, "A b"),
            (None, "one"),
            (3, None),
        ],
    }
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")}
    for table, rows in edge_case_rows.items():
        pq.write_table(
            arrow_table(table.columns, rows),
            data_dirs["awkward"] / f"{table.name}.parquet",
        )
        pq.write_table(
            arrow_table(table.columns, []), data_dirs["empty"] / f"{table.name}.parquet"
        )
    return {"sample": sample_tables} | {
        name: DuckDBTables(data_dir) for name, data_dir in data_dirs.items()
    }


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    """Yield a result future for each selected test case.

    Small queries spend most of their time waiting, so they run concurrently, each in its own Spark session.
    """

    def run_query(query, data):
        return query(spark.newSession(), corpora[data].folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", CHECKS, ids=lambda query: query.__name__)
def test_query(query, data, results, corpora):
    corpora[data].register("result", results[query, data].result())
    CHECKS[query](corpora[data])


def test_training_labels_exclude_held_out_documents(spark, sample_tables):
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, sample_tables.folder).collect()
    }
    assert training_ids == {
        doc_id
        for (doc_id,) in sample_tables.rows("SELECT doc_id FROM labels")
        if zlib.crc32(b"%d" % doc_id) % 5
    }
