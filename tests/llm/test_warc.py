"""Tests for Zstandard-compressed WARC files. All pages and corrupt records are synthetic."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.support import (
    PAGES_SCHEMA,
    sort_rows,
    random_text,
    create_df_with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from triplescape.llm.warc.archives import (
    read_archives,
    resolve_revisits,
    write_archives,
)
from triplescape.llm.warc.frames import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    PADDING_FRAME,
    FrameReader,
    compress_records,
    split_into_sections,
)
from triplescape.llm.warc.records import CorruptArchiveError, parse_record

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-03-01T12:00:00Z\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_frame_contents(data, limit=2**20):
    return [frame.content for frame in FrameReader(data, limit)]


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path, tiny_tasks):
    warc_like_html = "caf\u00e9\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (id, f"http://example.org/{id}", f"<p>{random_text(200, id)}</p>")
        for id in range(100, 400)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://x/a b\r\nWARC-Type: \u00e9", warc_like_html),
        (None, "u", warc_like_html),
    ]
    pages += [
        (4, "u", random_text(400_000, 4)),
        (5, "u", "twin"),
        (5, "u", "twin"),
        (None, "u", "alone"),
    ]
    pages += [(id, "u", "much copied") for id in range(500, 700)]
    archive_dir = str(tmp_path / "odd name %41")
    assert write_archives(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages), archive_dir
    ) == len(pages)
    records_df = read_archives(spark, archive_dir)

    def build_expected_row(id, html):
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == html and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            id,
            len(html.encode()),
            digest,
            *(("response", None) if id == canonical_id else ("revisit", canonical_id)),
        )

    actual = resolve_revisits(records_df).drop("url").collect()
    assert sort_rows(actual) == sort_rows(
        build_expected_row(id, html or "") for id, _, html in pages
    )
    assert collect_sorted_rows(
        records_df.filter("page_id IN (1, 3)").select("url", "payload")
    ) == [
        ("about:blank", b""),
        ("http://x/a%20b%0D%0AWARC-Type:%20%C3%A9", warc_like_html.encode()),
    ]
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES_SCHEMA, []), archive_dir)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, "u", "abc"),
            (2, "u", "abc"),
            (3, "u", "\u00e9\u00e9"),
            (4, "u", "\u00e9\u00e9"),
        ],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id")
    ) == [(3,)]


def test_each_record_frame_decompresses_with_only_the_leading_dictionary():
    records = [f"<html>{random_text(100, seed)}</html>".encode() for seed in range(300)]
    data = b"".join(compress_records(records, level=3))
    magic, length = struct.unpack_from("<II", data)
    assert magic == DICTIONARY_MAGIC
    dictionary = zstandard.decompress(data[8 : 8 + length])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = list(FrameReader(data, 2**20))
    assert [frame.content for frame in frames] == records
    assert [
        decompressor.decompress(data[frame.offset : frame.offset + frame.length])
        for frame in frames
    ] == records
    uncompressed_dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )
    padding = struct.pack("<II", 0x184D2A50, 3) + b"pad"
    assert (
        read_frame_contents(
            uncompressed_dictionary_frame + padding + data[8 + length :] + padding
        )
        == records
    )
    assert all(
        isinstance(content, CorruptArchiveError)
        for content in read_frame_contents(data[8 + length :])
    )


def test_large_archive_on_hadoop_filesystem_is_decoded_by_multiple_tasks(
    spark, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    pages = [(id, "u", random_text(200, id)) for id in range(600)]
    archive_dir = "viewfs://crawls/mounted/archives"
    write_archives(create_df(spark, PAGES_SCHEMA, pages).coalesce(1), archive_dir)
    records = (
        read_archives(spark, archive_dir, split_bytes=10_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == pages
    )
    assert len({row.task for row in records}) == 4
    (archive_path,) = tmp_path.glob("archives/*.warc.zst")
    byte_ranges = [
        (frame.offset, frame.length)
        for frame in FrameReader(archive_path.read_bytes(), 2**20)
    ]
    assert sorted((row.offset, row.length) for row in records) == byte_ranges


@pytest.mark.parametrize("size", [1, 5000])
def test_sections_split_on_frame_boundaries_when_records_contain_magic_number(size):
    rng = random.Random(0)
    records = [random_text(100, seed).encode() for seed in range(300)]
    records += [
        rng.randbytes(150_000) + FRAME_MAGIC + rng.randbytes(99),
        bytes(300_000),
        b"",
    ]
    data = PADDING_FRAME.join(compress_records(records, level=3))
    sections = list(
        split_into_sections(
            (data[start : start + 777] for start in range(0, len(data), 777)), size
        )
    )
    assert len(sections) > 10 and b"".join(section.data for section in sections) == data
    assert [
        frame.content for section in sections for frame in section.frames(2**20)
    ] == records


def test_rejects_frame_exceeding_decompressed_size_limit():
    error, next_content = read_frame_contents(
        zstandard.compress(bytes(10**6)) + zstandard.compress(b"next"), limit=1000
    )
    assert "more than 1000 bytes" in str(error) and next_content == b"next"


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "unknown version"),
        (b"Length: 5", b"Length: 4", "Content-Length is 4"),
        (b"Length: 5", b"Length: 60", "Content-Length is 60"),
        (b"Length: 5", b"Length: -5", "not a number"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "does not end there"),
        (b"\r\n\r\n", b"\r\n", "header does not end"),
        (b"WARC-Record-ID:", b"Other:", "warc-record-id is missing"),
        (b"resource", b"revisit", "warc-profile is missing"),
        (b"warc-type:", b"warc type", "malformed header line"),
        (b"2024-03-01T", b"March ", "not a UTC time"),
        (b"<urn", b"\xff", "not UTF-8"),
        (b"hello", b"jello", "does not match"),
    ],
)
def test_corrupt_record_raises_descriptive_error(old, new, problem):
    assert parse_record(RECORD).payload == b"hello"
    with pytest.raises(CorruptArchiveError, match=problem):
        parse_record(RECORD.replace(old, new))


def test_corruption_fails_strict_read_and_yields_error_rows_in_permissive_read(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame
        + b"junk" * 2000
        + valid_frame
        + zstandard.compress(RECORD[:-1])
        + valid_frame[:-3]
    )
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(Exception, match=f"a.warc.zst at byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert (
        rows
        == read_archives(spark, str(tmp_path), strict=False, split_bytes=1)
        .orderBy("offset")
        .collect()
    )
    assert [row.url for row in rows] == [
        "http://example.org/",
        None,
        "http://example.org/",
        None,
        None,
    ]
    assert [row.error is None for row in rows] == [True, False, True, False, False]
