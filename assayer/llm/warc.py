"""Write web pages to WARC 1.1 archives, and read archives of any size in parallel byte ranges.

Each record is a separate gzip member. A read task scans its split for the gzip magic bytes, starts
at the first candidate that decodes to a WARC record, and reads every record that starts inside the
split, even if it ends outside it.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assayer.functions.columns import named
from assayer.llm.frames import stored
from assayer.llm.tasks import (
    BATCH_BYTES,
    RangeReader,
    map_batches,
    new_file,
    create_output_dir,
)
from assayer.operators.lookup import join_lookup

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
# The WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Deflate stores at most this many uncompressed bytes before it inserts a block header.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_CHUNK_BYTES = 8192

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing exactly one WARC record."""


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int | None = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> int:
    """Write one record per row and one archive per partition to a new directory, and return the record count.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the smallest id becomes
    a response, and its duplicates become revisits that refer to it and omit the payload. Pass None to
    disable deduplication. Rows that tie for the smallest id are all responses; null ids rank last. Text
    is written as UTF-8, a null payload as empty, and a null URL as ``about:blank``.
    """
    input_df = pages.select(
        named(id_column).cast("bigint").alias("id"),
        coalesce(named(url_column).cast("string"), lit("about:blank")).alias("url"),
        coalesce(named(payload_column).cast("binary"), lit(b"")).alias("payload"),
    )
    content_hash = unhex(sha2("payload", 256))
    eligible_df = input_df.where(F.length("payload") >= lit(revisit_from_bytes))
    payload_groups = eligible_df.groupBy(content_hash.alias("content")).agg(
        F.min(when(col("id").isNotNull(), struct("id", "url"))).alias("original"),
        count("*").alias("copies"),
    )
    originals = stored(payload_groups.where(col("copies") > 1).drop("copies"))
    records = join_lookup(
        input_df, originals, {"content": content_hash}, null_matches=False
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_archive, create_output_dir(pages.sparkSession, folder), date)
    return (
        map_batches(records, write, "records bigint").agg(F.sum("records")).first()[0]
        or 0
    )


def read_records(
    spark: SparkSession, location: str, split_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at a directory, file or glob, in splits of about ``split_bytes``.

    Returns ``file``, the gzip member's ``offset`` and ``length``, ``headers`` and ``http_headers`` keyed by
    lowercase name, ``payload``, and its ``payload_sha1`` in Base32. A corrupt archive fails the
    job with `CorruptArchiveError`; records are never skipped.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    files_df = archives.select("path", "length").where(col("length") > 0)
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits_df = files_df.select("path", explode(split_offsets).alias("start"))
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism
    )
    return map_batches(
        splits_df.repartition(num_partitions),
        partial(_read_ranges, split_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(
    spark: SparkSession, location: str, split_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Read response and revisit records as pages.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and
    ``payload``. A response's size and digest are computed from its payload. A revisit has no payload, so
    the original's size and digest come from its headers. Ids are null unless `write_pages` wrote the archive.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    records = read_records(spark, location, split_bytes).where(
        headers["warc-type"].isin("response", "revisit")
    )
    return records.select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, col("payload_sha1"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    record_count = 0
    with new_file(
        folder, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(zlib.compress(_record(page, date), wbits=_GZIP_FORMAT))
            record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _sha1(payload)
    is_revisit = original is not None and original["id"] != page["id"]

    def make_record_id(target_page: Mapping[str, Any]) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target_page['url'], target_page['id'], date, digest))).urn}>"

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_ranges(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in read_records_in_range(
            split["path"], split["start"], split["start"] + split_bytes
        ):
            records.append(record)
            buffered_bytes += record["length"] + len(record["payload"])
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records_in_range(path: str, start: int, stop: int) -> Iterator[dict[str, Any]]:
    """Yield the records of one archive whose gzip members start in the byte range ``[start, stop)``."""
    with closing(RangeReader(path)) as archive:
        stop = min(stop, archive.size)
        offset = _find_first_member(archive, start, stop) if start else 0
        if offset is None:
            return
        try:
            while offset < stop:
                headers, block, end = _read_member(archive, offset)
                yield {
                    "file": path,
                    "offset": offset,
                    "length": end - offset,
                    **_parse_record_content(headers, block),
                }
                offset = end
            # The next task would silently skip members that are closely followed by corruption, so report it here.
            _validate_member_chain(archive, offset)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def _find_first_member(archive: RangeReader, start: int, stop: int) -> int | None:
    for chunk_start in range(start, stop, _READ_CHUNK_BYTES):
        chunk = archive.read(
            chunk_start,
            min(_READ_CHUNK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
        )
        magic_index = chunk.find(_GZIP_MAGIC)
        while magic_index >= 0:
            try:
                _validate_member_chain(archive, chunk_start + magic_index)
                return chunk_start + magic_index
            except CorruptArchiveError:
                magic_index = chunk.find(_GZIP_MAGIC, magic_index + 1)
    return None


def _validate_member_chain(archive: RangeReader, offset: int) -> None:
    """Raise unless valid records are contiguous from ``offset`` to EOF or beyond the maximum stored block size.

    This rules out false matches in a payload that is itself an archive, as deflate stores incompressible data verbatim.
    """
    validation_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, archive.size)
    while offset < validation_end:
        _, _, offset = _read_member(archive, offset)


def _read_member(
    archive: RangeReader, offset: int
) -> tuple[dict[str, str], bytes, int]:
    """Read the gzip member at ``offset`` and return its WARC headers, content block and end offset."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    record = bytearray()
    position = offset
    while not decompressor.eof and _RECORD_START.startswith(
        record[: len(_RECORD_START)]
    ):
        if not (compressed := archive.read(position, _READ_CHUNK_BYTES)):
            raise CorruptArchiveError(f"the member at byte {offset} is cut off")
        try:
            record += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no valid gzip member at byte {offset}: {error}"
            ) from None
        position += len(compressed)

    raw_header, _, body = bytes(record).partition(_BLANK_LINE)
    headers = _fields(raw_header)
    block = body[: -len(_BLANK_LINE)]
    length = headers.get("content-length", "")
    if not (
        raw_header.startswith(_RECORD_START)
        and body.endswith(_BLANK_LINE)
        and length.isdecimal()
    ):
        raise CorruptArchiveError(f"the member at byte {offset} is not a WARC record")
    if int(length) != len(block):
        raise CorruptArchiveError(
            f"the member at byte {offset} doesn't hold exactly one record"
        )
    return headers, block, position - len(decompressor.unused_data)


def _parse_record_content(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(raw_http_header)
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_sha1": _sha1(payload),
    }


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
