import io
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from starloom.llm.warc import build_capture_index, read_warc, write_warc
from starloom.llm.warc_format import (
    serialize_archive,
    iter_archive_records,
    parse_record,
    serialize_record,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, values

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
MENU = f"<nav>{generate_text(0, 300)}</nav>"
SITE_PAGES = [
    (n, f"http://a.example/{n}", MENU + generate_text(n, 9)) for n in range(300)
]


def round_trip_warc(spark, output_dir: Path, rows, **options):
    pages_df = make_df(
        spark, "page_id bigint, url string, html string", rows
    ).repartition(2)
    write_warc(
        with_clashing_columns(pages_df), str(output_dir / "warc"), NOON, **options
    )
    return read_warc(spark, str(output_dir / "warc"))


def test_round_trip_preserves_payloads(spark, tmp_path):
    # The third page's payload and URL are crafted to mimic WARC record syntax.
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "http://é/", "é\0" * 1_000_000),
        (3, "a\r\nb: c", forged),
    ]
    records_df = round_trip_warc(spark, tmp_path, [*rows, (None, "u", forged)])
    assert values(records_df, "page_id", "url", "payload", "date") == [
        (None, "u", forged.encode(), "2025-03-01T12:00:00Z"),
        (1, "about:blank", b"", "2025-03-01T12:00:00Z"),
        (2, "http://%C3%A9/", rows[1][2].encode(), "2025-03-01T12:00:00Z"),
        (3, "a%0D%0Ab:%20c", forged.encode(), "2025-03-01T12:00:00Z"),
    ]


@pytest.mark.parametrize("least_bytes", [0, 2])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    either_spark, tmp_path, least_bytes
):
    rows = [
        (1, "u", None),
        (2, "u", ""),
        *((n, f"u{n}", "é") for n in (3, 40, *range(3, 41))),
    ]
    records_df = round_trip_warc(
        either_spark, tmp_path, rows, least_revisit_bytes=least_bytes
    )
    empty_digest, duplicate_digest = (
        b32encode(sha1(text.encode()).digest()).decode() for text in ("", "é")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert values(build_capture_index(records_df), *columns) == [
        (
            (1, 0, empty_digest, "response", None)
            if least_bytes
            else (1, 0, empty_digest, "revisit", 2)
        ),
        (2, 0, empty_digest, "response", None),
        *((n, 2, duplicate_digest, "revisit", 40) for n in (3, *range(3, 40))),
        *[(40, 2, duplicate_digest, "response", None)] * 2,
    ]


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    records = round_trip_warc(
        spark, tmp_path, SITE_PAGES, archive_size=150_000
    ).collect()
    assert len({record.file for record in records}) > 2
    for record in records[::20]:
        archive = (tmp_path / "warc" / record.file.rpartition("/")[2]).read_bytes()
        assert record.file.endswith(".warc.zst") and archive[:4] == bytes.fromhex(
            "5d2a4d18"
        )
        dict_size = int.from_bytes(archive[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dict_size])
        )
        frame = archive[record.offset : record.offset + record.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.endswith(
            SITE_PAGES[record.page_id][2].encode() + b"\r\n\r\n"
        )
        assert record.length < len(zstandard.compress(decompressed, 19)) / 2
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(archive)
        )
        assert decompressed in stream.readall()


def test_rejects_corrupted_archives_and_records():
    record = serialize_record({"WARC-Type": "resource"}, generate_text(1, 500).encode())
    archive = serialize_archive([record, record[::-1]], level=3)
    # Deliberately corrupt the archive by truncating it or overwriting one byte.
    for corrupted in (archive[:-9], archive[:-9] + b"?" + archive[-8:]):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(iter_archive_records(memoryview(corrupted)))
    with pytest.raises(ValueError):
        parse_record(record[:-1])


def test_handles_empty_input(spark, tmp_path):
    assert build_capture_index(round_trip_warc(spark, tmp_path, [])).isEmpty()
