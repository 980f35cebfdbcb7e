"""Tests for tokenization, ORC token files and sequence packing."""

import math
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    sort_rows,
    random_text,
    create_df_with_conflicting_columns,
)
from tests.support import create_df
from triplescape.llm.common.tokens import TokenEncoder, num_encoding_tasks
from triplescape.llm.packing import OpenBins, pack_documents, assemble_sequences
from triplescape.llm.queries import get_tokenizer_path
from triplescape.llm.token_files import read_token_files, write_token_files
from triplescape.runtime.session import overridden

_TEXT_FRAGMENTS = [
    *"aAzJ.,!?'1 \n\x0b\x1c\x00\u0085\u00a0\u0301\u030c\u03a3\u0130\u6f22",
    "the",
    "'s",
    "<|endoftext|>",
]
_TEXT_FRAGMENTS += [*"\u00c0\u00c9\u00d7\u00de\u00df\u00e9\u00ff"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TokenEncoder(spark, tokenizer_path, end_id=1)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def check_encoding(texts):
        token_ids, counts = encoder.encode(pa.array(texts))
        expected = brute_force.token_ids(texts, tokenizer_path)
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [len(doc_tokens) for doc_tokens in expected],
        )

    check_encoding()


@pytest.mark.parametrize(
    ("text_bytes", "tasks"),
    [(0, 1), (10, 1), (11, 2), (400, 4), (401, 5), (10**8, 10**6)],
)
def test_task_count_follows_shuffle_partitions_within_size_limits(
    spark, text_bytes, tasks
):
    assert (
        num_encoding_tasks(spark, text_bytes, min_task_bytes=10, max_task_bytes=100)
        == tasks
    )


@pytest.mark.parametrize(
    ("limit", "files"), [("min_shard_bytes", 4), ("max_shard_bytes", 9)]
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, tiny_slices, limit, files
):
    rows = edge_case_documents() + [(1000 - i, random_text(i, i)) for i in range(200)]
    output_dir = str(tmp_path / "tokens")
    shard_bytes = math.ceil(sum(len(text.encode()) for _, text in rows if text) / 9)
    write_token_files(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        output_dir,
        get_tokenizer_path(),
        end_id=1,
        **{limit: shard_bytes},
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) == files
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    encoded = brute_force.token_ids([text for _, text in rows], get_tokenizer_path())
    expected = [
        (doc_id, len(token_ids), token_ids)
        for (doc_id, _), token_ids in zip(rows, encoded, strict=True)
    ]
    assert sort_rows((row.doc_id, *row[2:]) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            create_df(spark, DOCUMENTS_SCHEMA, []),
            output_dir,
            get_tokenizer_path(),
            end_id=1,
        )


def test_orc_files_support_stripe_splits_and_predicate_pushdown(spark, tmp_path):
    documents_df = spark.range(12_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    output_dir = str(tmp_path / "tokens")
    with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
        write_token_files(
            documents_df, output_dir, get_tokenizer_path(), end_id=1, stripe_bytes=2**16
        )
    (orc_file,) = tmp_path.glob("tokens/*.orc")
    apache = spark.sparkContext._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(apache.hadoop.conf.Configuration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(orc_file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 2
    assert all(
        feature in footer for feature in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )

    def count_scanned_rows(doc_id):
        filtered_df = read_token_files(spark, output_dir).filter(
            F.col("doc_id") == doc_id
        )
        assert len(filtered_df.collect()) == (doc_id % 2 == 0)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(10_000) <= 1000
    assert count_scanned_rows(10_001) == 0
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": orc_file.stat().st_size // 3}
    ):
        partition_counts = (
            read_token_files(spark, output_dir)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 12_000
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_match_reference_best_fit_with_fullest_bin_eviction(
    sizes, max_open_bins
):
    bins = OpenBins(20, max_open_bins)
    loads = {}
    offsets = []
    for size in sizes:
        bin_id, offset = bins.place(size)
        assert offset == loads.get(bin_id, 0)
        loads[bin_id] = offset + size
        offsets.append(offset)
    assert offsets == brute_force.best_fit_loads(sizes, 20, max_open_bins)


def test_packing_exceeds_shuffle_partition_count_for_large_corpus(spark):
    documents_df = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('a ', 50) AS text"
    )
    chunks_df = pack_documents(
        documents_df, get_tokenizer_path(), end_id=1, max_lane_bytes=20_000
    )
    actual = chunks_df.select(
        F.spark_partition_id().alias("lane"), "doc_id", "sequence_id", "offset"
    ).collect()
    partition_counts = np.bincount([row.lane for row in actual])
    assert len(partition_counts) == 10 and partition_counts.max() < 260
    assert (
        len({row.doc_id for row in actual})
        == len({row[2:] for row in actual})
        == len(actual)
        == 2000
    )


def test_packing_is_lossless_efficient_and_deterministic_on_edge_cases(
    spark, tiny_slices
):
    rows = edge_case_documents() + [
        (100 + i, random_text(i * i % 97, i)) for i in range(900)
    ]
    rows += [(num_words, "a " * num_words) for num_words in (255, 256, 511)]
    documents_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    chunks_df, repartitioned_chunks_df = (
        pack_documents(
            source_df,
            get_tokenizer_path(),
            end_id=1,
            capacity=256,
            open_bins=64,
            min_lane_bytes=200_000,
        )
        for source_df in (documents_df, documents_df.repartition(5))
    )
    actual = chunks_df.collect()
    assert sort_rows(actual) == sort_rows(repartitioned_chunks_df.collect())
    encoded = zip(
        rows,
        brute_force.token_ids([text for _, text in rows], get_tokenizer_path()),
        strict=True,
    )
    expected_chunks = [
        (doc_id, start // 256, start, token_ids[start : start + 256])
        for (doc_id, _), token_ids in encoded
        for start in range(0, len(token_ids), 256)
    ]
    assert sort_rows(
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected_chunks)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in actual
    )
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= 1.03 * sum(row.length for row in actual) / 256
