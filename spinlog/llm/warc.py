"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

The reader is splittable without an index. Each task scans its byte range for the gzip magic bytes,
validates a candidate by decompressing it and parsing its WARC header, and owns the records that
start inside the range, reading past its end to finish the last one.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spinlog.llm.frames import job_steps
from spinlog.operators.joins import lookup_join
from spinlog.operators.ordering import top_k_per_group
from spinlog.sources import files

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maximum size of an uncompressed deflate block. An archive nested in a payload can be mistaken for
# records for at most this many bytes, so a longer contiguous chain of members must be top-level.
MAX_STORED_BLOCK_BYTES = 65_535

READ_AHEAD_BYTES = 2**20
INFLATE_BYTES = 2**13
BATCH_BYTES = 8 * 2**20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a folder with no existing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. A null `html` is an empty
    payload, and a null `url` or id omits that header. Pages with a null id and duplicates of a
    response row are also written as responses. Other columns are ignored. Each file is written to
    a temporary path and renamed when complete, so task retries are safe.
    """
    spark = pages.sparkSession
    if files.find(spark, folder, "*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives.")
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_file, folder=files.qualify_path(spark, folder), date=f"{date:%FT%TZ}"
    )

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select("page_id", "url", payload)
    is_dedup_candidate = (F.length("payload") >= min_revisit_bytes) & isnotnull(
        "page_id"
    )
    # Headers use SHA-1 by convention, but it isn't collision-resistant enough for deduplication.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    with job_steps(spark) as save:
        candidates = save(
            rows.where(is_dedup_candidate).select("content", "page_id", "url")
        )
        latest = top_k_per_group(candidates, ["content"], [desc("page_id"), "url"], 1)
        canonical_pages = latest.drop("position").toDF(
            "content", "refers_to", "refers_to_url"
        )
        page_hashes = candidates.drop("url").distinct()
        revisits = lookup_join(
            page_hashes, canonical_pages, "content", spread_by="page_id"
        )
        revisits = save(revisits.where(col("page_id") < col("refers_to")))
        records = rows.join(revisits, ["page_id", "content"], "left")
        records.mapInArrow(write_partition, "path string").write.format("noop").mode(
            "append"
        ).save()


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read the `*.warc.gz` files under a path as `RECORD_SCHEMA` rows, in splits of `split_bytes`.

    `payload` is the body of an HTTP message, the whole block of a non-HTTP record, or null for a
    revisit. `payload_digest` (hexadecimal SHA-1) and `payload_bytes` describe the full payload,
    even for a revisit. Missing headers become nulls, and the result is empty if no files match.
    A corrupt file fails the job instead of silently dropping records.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = listing.where(col("length") > 0).select(
        "path", explode(starts).alias("start")
    )
    # Each tiny row is a large read. An explicit partition count stops Spark from coalescing them.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = splits.repartitionByRange(num_partitions, "path", "start")
    read_partition = partial(_read_ranges, split_bytes=split_bytes)
    return splits.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


@dataclass(frozen=True)
class GzipMember:
    """A WARC record and the byte range [`start`, `end`) of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class ArchiveReader:
    """Reads records from an open archive file, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members_starting_in(self, start: int, end: int) -> Iterator[GzipMember]:
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := self._member_at(offset)):
            yield member
            offset = member.end
        # The next split skips invalid boundaries, so this split must report the corruption.
        if not self._is_boundary(offset):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {offset}."
            )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, INFLATE_BYTES):
            chunk = self._read(
                offset, min(INFLATE_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            match_pos = -1
            while (match_pos := chunk.find(GZIP_MAGIC, match_pos + 1)) >= 0:
                yield offset + match_pos

    def _is_boundary(self, candidate: int) -> bool:
        offset = candidate
        while offset < self._size and offset - candidate <= MAX_STORED_BLOCK_BYTES:
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = _split_message(bytes(content))
        length = _parse_int64(headers.get("content-length"))
        if length is None or not 0 <= length <= len(body) or body[length:].strip():
            return None
        return GzipMember(
            start, offset - len(decompressor.unused_data), headers, body[:length]
        )

    def _read(self, start: int, length: int) -> bytes:
        buffer_offset = start - self._buffer_start
        length = min(length, self._size - start)
        if buffer_offset < 0 or buffer_offset + length > len(self._buffer):
            self._buffer = self._file.read_at(
                min(READ_AHEAD_BYTES, self._size - start), start
            )
            self._buffer_start, buffer_offset = start, 0
        return self._buffer[buffer_offset : buffer_offset + length]


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path, safe="/:@").replace("s3a:", "s3:", 1)
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, output_dir = _resolve_filesystem(folder)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, buffer_size=READ_AHEAD_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(
                zlib.compress(_serialize_record(page, date), wbits=_GZIP_WBITS)
            )
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    file_system.move(temp_path, f"{output_dir}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["content"]
            ),
            "WARC-Refers-To-Target-URI": _escape_url(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _record_id(page_id: int | None, url: str | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash.hex()} {url}').urn}>"


def _escape_url(url: str | None) -> str | None:
    """Percent-encode whitespace and other characters that could break a header."""
    return url and quote(url, safe="%/:?#[]@!$&'()*+,;=")


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *fields]).encode() + _BLANK_LINE


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers (keyed by lowercase name) and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int64(text: str | None) -> int | None:
    is_integer = text and text.removeprefix("-").isdecimal() and len(text) <= 20
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _read_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as file:
            for member in ArchiveReader(file, path).members_starting_in(
                start, start + split_bytes
            ):
                rows.append(_member_to_row(member, path))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _member_to_row(member: GzipMember, path: str) -> dict:
    get_header = member.headers.get
    is_http = get_header("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_message(member.block) if is_http else ({}, member.block)
    )
    if get_header("warc-type") == "revisit":
        digest = _parse_sha1_digest(get_header("warc-payload-digest", ""))
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
    else:
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
    return {
        "path": path,
        "offset": member.start,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": _parse_int64(get_header("page-id")),
        "refers_to": _parse_int64(get_header("refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_sha1_digest(header_value: str) -> str | None:
    algorithm, _, encoded = header_value.lower().partition(":")
    try:
        digest = (
            base64.b32decode(encoded.upper())
            if len(encoded) == 32
            else bytes.fromhex(encoded)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None
