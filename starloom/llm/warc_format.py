"""Serialize and parse WARC 1.1 records and IIPC "Zstandard Compression for WARC" archives.

An archive begins with a skippable frame containing its dictionary. Each record is compressed as a
separate frame, so a reader that has the dictionary can seek to any record.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha1

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER_FORMAT = "<II"

# An empty skippable frame. Readers ignore it, and all its bytes are ASCII.
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGICS[0], 0)

# Dictionary training limits: the maximum number of records, sampled evenly across the archive, and
# the bytes per record, taken from its head and tail, where a site's pages share boilerplate.
_SAMPLE_RECORDS = 1_000
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 8
_DICTIONARY_SIZE_RANGE = range(8 << 10, 112 << 10)

_BLANK_LINE = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload without HTTP headers."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    if (
        not version.startswith("WARC/")
        or rest[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("A frame does not hold exactly one WARC record")
    block = rest[: -len(_BLANK_LINE)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def serialize_archive(records: Sequence[bytes], level: int) -> bytes:
    dictionary = _train_dictionary(records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    header = struct.pack(
        _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed_dict)
    )
    return b"".join([header, compressed_dict, *map(compressor.compress, records)])


def iter_archive_records(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (frame offset, frame length, record) tuples. Raise if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, archive, offset)
        if magic not in _SKIPPABLE_FRAME_MAGICS:
            size = _frame_size(archive[offset:])
            yield offset, size, decompressor.decompress(archive[offset : offset + size])
            offset += size
            continue
        offset += struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + size
        if magic == _DICTIONARY_FRAME_MAGIC:
            dict_bytes = bytes(archive[offset - size : offset])
            dict_bytes = (
                zstandard.decompress(dict_bytes)
                if dict_bytes.startswith(zstandard.FRAME_HEADER)
                else dict_bytes
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dict_bytes)
            )


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    half = _SAMPLE_BYTES // 2
    samples = [
        record if len(record) <= _SAMPLE_BYTES else record[:half] + record[-half:]
        for record in records[:: -(-len(records) // _SAMPLE_RECORDS)]
    ]
    size = min(
        max(sum(map(len, samples)) // 20, _DICTIONARY_SIZE_RANGE.start),
        _DICTIONARY_SIZE_RANGE.stop,
    )
    # Training fails with too few samples, so repeat them. Fixing k and d skips the parameter search.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _frame_size(data: memoryview) -> int:
    """Compute a frame's size from its block headers (RFC 8878: last-block bit, 2-bit type, size)."""
    offset = zstandard.frame_header_size(data)
    is_last = False
    while not is_last:
        if offset + 3 > len(data):
            raise ValueError("The archive breaks off inside a record")
        header = int.from_bytes(data[offset : offset + 3], "little")
        is_last = header & 1
        is_rle_block = header >> 1 & 3 == 1
        offset += 3 + (1 if is_rle_block else header >> 3)
    return offset + 4 * zstandard.get_frame_parameters(data).has_checksum
