import gzip
import hashlib
import random
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import pytest

from spinlog.llm import queries, warc
from tests.llm.support import (
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

# All pages and URLs in this module are synthetic test data.
URL = "https://example.org/"
PAGES = [
    *((n, f"{URL}{n}", "é" * 500) for n in range(40)),
    (39, f"{URL}39", "é" * 500),
    (None, URL, "é" * 500),
    (50, URL, "x" * 999),
    (51, URL, "x" * 999),
    (60, None, None),
    (61, "", ""),
    (
        -62,
        f"{URL}a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08\x00\r\n\r\n",
    ),
    (2**63 - 1, URL, generate_text(1, 500_000, 10**9)),
]


def make_gzip_member(block, level=6):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def member_offsets_by_split(content, split_bytes):
    reader = warc.ArchiveReader(pa.BufferReader(content), "archive")
    ranges = (
        (start, start + split_bytes) for start in range(0, len(content), split_bytes)
    )
    return [
        member.start
        for byte_range in ranges
        for member in reader.members_starting_in(*byte_range)
    ]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 1000 and page_id is not None and page_id < max(matching_ids)
        )
        type_and_reference = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@pytest.mark.parametrize("split", [1, 2, 3, 50, 97, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(split):
    # Stored uncompressed, these payloads look like gzip member boundaries in the file.
    payloads = [
        warc.GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        make_gzip_member(b"a") + make_gzip_member(b"nested"),
    ]
    members = [
        make_gzip_member(b""),
        *(make_gzip_member(payload, level=0) for payload in payloads),
        make_gzip_member(b"last"),
    ]
    expected_offsets = list(accumulate(map(len, members[:-1]), initial=0))
    assert member_offsets_by_split(b"".join(members), split) == expected_offsets


def test_ignores_large_archive_nested_in_payload():
    inner = b"".join(
        make_gzip_member(random.Random(n).randbytes(3_000)) for n in range(100)
    )
    outer = make_gzip_member(inner, level=0)
    assert member_offsets_by_split(outer + make_gzip_member(b"after"), 20_000) == [
        0,
        len(outer),
    ]


@pytest.mark.parametrize("split", [7_000, 100_000, 10**6])
@pytest.mark.parametrize(
    "lost", [slice(0, 1), slice(150_000, 150_009), slice(-5, None)]
)
def test_corrupt_archive_raises_error(split, lost):
    content = bytearray().join(
        make_gzip_member(random.Random(n).randbytes(3_000)) for n in range(100)
    )
    # Delete bytes to simulate corruption.
    del content[lost]
    with pytest.raises(ValueError, match="damaged"):
        member_offsets_by_split(bytes(content), split)


def test_edge_case_pages_round_trip(spark, frame_of, tmp_path, as_if_large):
    output_dir = tmp_path / "web 100% é"
    pages_df = with_conflicting_columns(
        frame_of(PAGES, "page_id long, url string, html string")
    )
    warc.write_archives(
        pages_df, str(output_dir), captured_at=datetime(2024, 5, 1, tzinfo=timezone.utc)
    )
    records_df = warc.read_archives(spark, str(output_dir), split_bytes=300_000)
    actual_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected_records(PAGES))

    by_id = {row.page_id: row for row in records_df.collect()}
    assert by_id[-62].url == f"{URL}a%20b%0D%0AWARC-Type:%20revisit"
    assert (by_id[60].url, by_id[60].payload, by_id[0].payload) == (None, b"", None)
    assert by_id[0].date == "2024-05-01T00:00:00Z"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert (
        decompressed.count(f"WARC-Refers-To: {by_id[39].record_id}\r\n".encode()) == 39
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_query_round_trips_every_page(spark, small_dir):
    pages = table_rows(small_dir, "pages", "page_id", "url", "html")
    records = queries.warc_round_trip(spark, small_dir).drop("url").collect()
    assert sorted_rows(records) == sorted_rows(expected_records(pages))


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.warc_round_trip(spark, empty_corpus).collect() == []
