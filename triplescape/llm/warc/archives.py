"""Read and write crawled pages as Zstandard WARC files.

All I/O goes through Spark's text reader and writer, so archives can be stored on any file system Spark supports,
and tasks stream them in bounded memory.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.llm.common.batches import (
    SLICE_BYTES,
    MAX_BATCH_ROWS,
    ColumnBatch,
    map_partitions,
)
from triplescape.llm.common.corpus import sanitize_text
from triplescape.llm.warc.frames import (
    FRAME_MAGIC,
    PADDING_FRAME,
    Frame,
    Section,
    compress_records,
    split_into_sections,
)
from triplescape.llm.warc.records import (
    REVISIT_PROFILE,
    CorruptArchiveError,
    build_http_header,
    parse_record,
    serialise_record,
    sha1_base32,
)
from triplescape.runtime.files import Location
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions
from triplescape.runtime.skew import skew_lookup_join

SUFFIX = ".warc.zst"
UNKNOWN_URL = "about:blank"

# Treat each "line" as raw bytes. Hadoop's pass-through codec disables decompression based on the file extension.
_RAW_READ_OPTIONS = {
    "encoding": "ISO-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting under its name in Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}

_RECORD_COLUMNS = {
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "payload_digest": "string",
    "error": "string",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to a new `folder`, and return the record count.

    The payload is the UTF-8 encoded html. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the largest id is written as a response, and the others as revisits that reference it and omit the
    payload. Each task writes one file. Files are renamed only after Spark commits them all, so retries leave no
    partial archives.

    Null html becomes an empty payload. A null or empty URL is written as `about:blank`; whitespace, control and
    non-ASCII characters in URLs are percent-encoded. Null ids sort lowest. Duplicate rows produce duplicate records,
    so rows tied for the largest id are all responses. Other columns are ignored. Empty input produces a folder with
    no archives, and a non-empty `folder` raises `FileExistsError`. Records over 1 GiB are written, but
    `read_archives` rejects them unless `max_record_bytes` is increased.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate payloads by SHA-256, because SHA-1 collisions exist on the web.
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_scope():
        content_hashes = materialize_to_parquet(
            rows.filter(F.length("payload") >= min_revisit_bytes).select(
                "content", "page_id"
            )
        )
        content_groups = content_hashes.groupBy("content").agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies")
        )
        with_originals = skew_lookup_join(
            rows,
            materialize_to_parquet(content_groups.filter("copies > 1").drop("copies")),
            "content",
            "left",
            like=content_hashes,
        )
        frames = map_partitions(
            with_originals,
            partial(_encode_archive, date=date, level=level),
            "frames binary",
        )
        writer = (
            frames.select(F.col("frames").cast("string"))
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
        )
        writer.options(**_RAW_READ_OPTIONS).text(
            folder,
            compression="none",
            lineSep=PADDING_FRAME.decode(_RAW_READ_OPTIONS["encoding"]),
        )
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(_rename_archive, target), target.names()))
    return pages.count()


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    split_bytes: int = 2**27,
) -> DataFrame:
    """Recursively read the `.warc.zst` files at `path`, returning one row per record.

    Files of up to `split_bytes` are decoded by the task that scans them. Larger files are split at frame boundaries
    without decompression, and the sections are repartitioned for parallel decoding.

    The columns are the frame location (file, offset, length), the main fields (record_type, record_id,
    refers_to_record, url, page_id), all `headers` keyed by lower-case name, the `payload`, and its base32 SHA-1
    digest. Revisits have no payload of their own; see `resolve_revisits`.

    Each frame must contain exactly one record with a known version, all mandatory fields, and matching length and
    digests. If `strict` is set, a corrupt frame fails the job. Otherwise it produces a row with only its location and
    an `error`, and reading resumes at the next frame. Empty files and folders produce no rows.
    """
    reader = spark.read.options(
        **_RAW_READ_OPTIONS, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    lines = reader.text(path, lineSep=FRAME_MAGIC.decode(_RAW_READ_OPTIONS["encoding"]))
    chunks = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "binary(value) AS piece",
    )
    split_sections = partial(_iter_sections, size=min(split_bytes, SLICE_BYTES))
    decode = partial(_decode_sections, strict=strict, max_record_bytes=max_record_bytes)
    large_file_sections = map_partitions(
        chunks.filter(F.col("size") > split_bytes),
        lambda batches: (
            {name: [value] for name, value in section.items()}
            for section in split_sections(batches)
        ),
        "file string, offset bigint, dictionary binary, data binary",
    ).repartition(get_shuffle_partitions(spark), "file", "offset")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    records = map_partitions(
        chunks.filter(F.col("size") <= split_bytes),
        lambda batches: decode(split_sections(batches)),
        schema,
    )
    records = records.union(
        map_partitions(
            large_file_sections, lambda batches: decode(_iter_rows(batches)), schema
        )
    )
    return records.withColumn(
        "page_id", F.expr("try_cast(headers['page-id'] AS bigint)")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) for each response and revisit.

    A revisit takes its size and digest from the referenced response, and `refers_to` is that response's page_id.
    All three are null if the response is missing from `records`.
    """
    columns = [
        "page_id",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
        "url",
    ]
    captures = materialize_to_parquet(
        records.selectExpr(*columns, "bigint(length(payload)) AS size")
    )
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'")
    response_lookup = responses.selectExpr(
        "record_id AS refers_to_record",
        "size",
        "payload_digest",
        "page_id AS refers_to",
    )
    resolved = skew_lookup_join(
        revisits.drop("size", "payload_digest"),
        response_lookup.distinct(),
        "refers_to_record",
        "left",
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.selectExpr(
        "page_id",
        "size AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= SLICE_BYTES or len(chunk) >= MAX_BATCH_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _encode_archive(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[ColumnBatch]:
    frames = compress_records(
        (_build_record(date, **page) for page in _iter_rows(batches)), level
    )
    return ({"frames": [b"".join(chunk)]} for chunk in _chunk_by_size(frames, len))


def _rename_archive(folder: Location, name: str) -> None:
    if name.endswith(".txt") and (folder / name).size():
        (folder / name).move_to(folder / (name.removesuffix(".txt") + SUFFIX))


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{content.hex()}').urn}>"

    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or UNKNOWN_URL,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        fields, build_http_header(len(payload)) + (b"" if is_revisit else payload)
    )


def _iter_sections(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict]:
    for (file, file_size), rows in groupby(
        _iter_rows(batches), itemgetter("file", "size")
    ):
        for section in split_into_sections(
            _restore_frame_magic(map(itemgetter("piece"), rows), file_size), size
        ):
            yield {"file": unquote(file)} | vars(section)


def _restore_frame_magic(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Restore the magic numbers that Spark stripped as line separators, using `file_size` to detect a trailing one."""
    for chunk in chunks:
        yield (chunk + FRAME_MAGIC)[:file_size]
        file_size -= len(chunk) + len(FRAME_MAGIC)


def _decode_sections(
    cut: Iterable[dict], strict: bool, max_record_bytes: int
) -> Iterator[ColumnBatch]:
    file_sections = ((row.pop("file"), Section(**row)) for row in cut)
    rows = (
        _frame_to_row(file, frame, strict)
        for file, section in file_sections
        for frame in section.frames(max_record_bytes)
    )
    for chunk in _chunk_by_size(rows, lambda row: len(row.get("payload", b""))):
        yield {name: [row.get(name) for row in chunk] for name in _RECORD_COLUMNS}


def _frame_to_row(file: str, frame: Frame, strict: bool) -> dict[str, object]:
    location = {"file": file, "offset": frame.offset, "length": frame.length}
    try:
        if isinstance(frame.content, CorruptArchiveError):
            raise frame.content
        record = parse_record(frame.content)
    except CorruptArchiveError as error:
        if strict:
            raise CorruptArchiveError(
                f"{file} at byte {frame.offset}: {error}"
            ) from error
        return location | {"error": str(error)}
    return location | {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "refers_to_record": record.fields.get("warc-refers-to"),
        "url": record.fields.get("warc-target-uri"),
        "headers": record.fields,
        "payload": record.payload,
        "payload_digest": sha1_base32(record.payload),
    }
