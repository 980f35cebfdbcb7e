"""Zstandard framing for archives: an optional dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import zstandard

from triplescape.llm.warc.records import CorruptArchiveError

# Zstandard magic numbers. The low four bits of a skippable frame's magic can be anything; 0xD marks the dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_FORMAT = "<II"
_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
# Bit mask for the frame header descriptor; its value is also the checksum length in bytes.
_CHECKSUM_FLAG = 4
_RLE_BLOCK_TYPE = 1
# Decompress in small chunks, since a few input bytes can expand to 128 kB.
_INPUT_CHUNK_BYTES = 2**12
_DICTIONARY_BYTES = 2**15
_MAX_DICTIONARY_BYTES = 2**24
_TRAINING_BYTES = 2**20

# An empty skippable frame, which all readers ignore.
PADDING_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, 0)


@dataclass(frozen=True)
class Frame:
    """A frame's byte range in its file, with either its decompressed content or the decoding error."""

    offset: int
    length: int
    content: bytes | CorruptArchiveError


@dataclass(frozen=True)
class Section:
    """Complete frames starting at file `offset`, plus the `dictionary` frame needed to decode them independently."""

    offset: int
    dictionary: bytes
    data: bytes

    def frames(self, max_frame_bytes: int) -> Iterator[Frame]:
        for frame in FrameReader(self.dictionary + self.data, max_frame_bytes):
            if frame.offset >= len(self.dictionary):
                yield replace(
                    frame, offset=self.offset + frame.offset - len(self.dictionary)
                )


def compress_records(records: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield one compressed frame per record.

    A dictionary trained on the first records is prepended to the first frame, unless there are too few to train on.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, steps=1, level=level
        )
    except zstandard.ZstdError:
        dictionary, prefix = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        prefix = (
            struct.pack(
                _SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict)
            )
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        yield prefix + compressor.compress(record)
        prefix = b""


def split_into_sections(chunks: Iterable[bytes], size: int) -> Iterator[Section]:
    """Split a file's byte chunks into sections of about `size` bytes, without decompressing them."""
    stream = _StreamBuffer(chunks)
    offset = 0
    dictionary = b""
    while stream.peek(0, 1):
        end = stream.next_frame(0)
        while end < size and stream.peek(end, 1):
            end = stream.next_frame(end)
        section = Section(offset, dictionary, stream.take(end))
        magic, length = struct.unpack_from(
            _SKIPPABLE_HEADER_FORMAT, section.data.ljust(_HEADER_BYTES)
        )
        if offset == 0 and magic == DICTIONARY_MAGIC:
            dictionary = section.data[: _HEADER_BYTES + length]
        offset += len(section.data)
        yield section


class _StreamBuffer:
    """A lookahead buffer over byte chunks. Offsets are relative to the first unconsumed byte."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._buffer = bytearray()

    def peek(self, offset: int, length: int) -> bytes:
        while (
            len(self._buffer) < offset + length
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._buffer += chunk
        return bytes(self._buffer[offset : offset + length])

    def take(self, length: int) -> bytes:
        data = self.peek(0, length)
        del self._buffer[:length]
        return data

    def next_frame(self, offset: int) -> int:
        """Return the offset of the next record frame after the frame or corrupt data at `offset`."""
        header = self.peek(offset, _MAX_FRAME_HEADER_BYTES).ljust(
            _MAX_FRAME_HEADER_BYTES
        )
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, header)
        if header.startswith(FRAME_MAGIC):
            offset = self._after_blocks(
                offset + zstandard.frame_header_size(header)
            ) + (header[4] & _CHECKSUM_FLAG)
        elif magic & ~0xF == SKIPPABLE_MAGIC and length <= _MAX_DICTIONARY_BYTES:
            offset += _HEADER_BYTES + length
        else:
            offset += 1
        return _find_next_magic(self.peek, offset)

    def _after_blocks(self, offset: int) -> int:
        """Return the offset past a frame's blocks. Following block headers skips any magic number inside a block."""
        while len(header := self.peek(offset, 3)) == 3:
            bits = int.from_bytes(header, "little")
            is_last = bits & 1
            block_type = bits >> 1 & 3
            length = bits >> 3
            if length > zstandard.BLOCKSIZE_MAX:
                break
            offset += len(header) + (1 if block_type == _RLE_BLOCK_TYPE else length)
            if is_last:
                break
        return offset


def _find_next_magic(read: Callable[[int, int], bytes], offset: int) -> int:
    while chunk := read(offset, _INPUT_CHUNK_BYTES + len(FRAME_MAGIC) - 1):
        if (index := chunk.find(FRAME_MAGIC)) >= 0:
            return offset + index
        offset += min(len(chunk), _INPUT_CHUNK_BYTES)
    return offset


class FrameReader:
    """Decompresses the frames in `data` sequentially, resuming at the next magic number after a corrupt frame."""

    def __init__(self, data: bytes, max_frame_bytes: int) -> None:
        self._data = data
        self._size = len(data)
        self._max_frame_bytes = max_frame_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[Frame]:
        offset = 0
        while offset < self._size:
            try:
                content, end = self._frame_at(offset)
            except (CorruptArchiveError, zstandard.ZstdError) as error:
                content, end = CorruptArchiveError(str(error)), _find_next_magic(
                    self._read, offset + 1
                )
            if content is not None:
                yield Frame(offset, end - offset, content)
            offset = end

    def _frame_at(self, offset: int) -> tuple[bytes | None, int]:
        """Return the frame's content (None for a skippable frame) and its end offset."""
        header = self._read(offset, _HEADER_BYTES)
        if header.startswith(FRAME_MAGIC):
            return self._decompressed(offset, self._max_frame_bytes)
        magic, length = struct.unpack(
            _SKIPPABLE_HEADER_FORMAT, header.ljust(_HEADER_BYTES, b"\0")
        )
        if magic & ~0xF != SKIPPABLE_MAGIC:
            raise CorruptArchiveError("not a Zstandard frame")
        if (end := offset + _HEADER_BYTES + length) > self._size:
            raise CorruptArchiveError("the file ends within a skippable frame")
        if magic == DICTIONARY_MAGIC and offset == 0:
            self._load_dictionary(length)
        return None, end

    def _load_dictionary(self, length: int) -> None:
        if length > _MAX_DICTIONARY_BYTES:
            raise CorruptArchiveError("the dictionary is too large")
        dictionary = self._read(_HEADER_BYTES, length)
        if dictionary.startswith(FRAME_MAGIC):
            dictionary, _ = self._decompressed(_HEADER_BYTES, _MAX_DICTIONARY_BYTES)
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def _decompressed(self, offset: int, max_bytes: int) -> tuple[bytes, int]:
        stream = self._decompressor.decompressobj()
        content = bytearray()
        while not stream.eof:
            if not (chunk := self._read(offset, _INPUT_CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends within a frame")
            content += stream.decompress(chunk)
            offset += len(chunk)
            if len(content) > max_bytes:
                raise CorruptArchiveError(
                    f"the frame holds more than {max_bytes} bytes"
                )
        return bytes(content), offset - len(stream.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        return self._data[offset : offset + length]
