"""Tests for WARC archives: lossless round trips, and reading each record exactly once for any split size.

The pages and the archive corruption are synthetic test data.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from assayer.llm.jobs import page_archive
from assayer.llm.warc import (
    CorruptArchiveError,
    read_pages,
    read_records,
    read_records_in_range,
    write_pages,
)
from tests.llm.corpus import encode_utf8, with_conflicting_columns
from tests.support import assert_same_rows, frame, records

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    """Build a gzipped WARC record as a third-party writer might produce it."""
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_payloads_by_range(file: Path, split_bytes: int) -> list[bytes]:
    offsets = range(0, file.stat().st_size, split_bytes)
    return [
        record["payload"]
        for start in offsets
        for record in read_records_in_range(str(file), start, start + split_bytes)
    ]


def test_job_output_matches_source_pages(spark, corpus_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(records(corpus_dir, "pages"), key=lambda page: page["page_id"]):
        payload = encode_utf8(page["html"])
        page_id = page["page_id"]
        type_and_ref = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(page_archive(spark, corpus_dir).collect(), expected)


def test_edge_case_pages_round_trip_with_small_splits(spark, workspace, every_scale):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "http://a.example/é x\r\nPage-ID: 9", warc_like_html),
        (None, None, warc_like_html),
        (2, "u", "ab"),
        (3, "u", "ab"),
    ]
    rows += [(4, "u", "same"), (4, "u", "same"), (5, "u", "same"), (6, "", None)]
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    archive_dir = workspace.path("an archive")
    assert write_pages(pages_df.coalesce(2), archive_dir, revisit_from_bytes=3) == 8

    result_df = read_pages(spark, archive_dir, split_bytes=100)
    expected = [
        (
            1,
            "http://a.example/%C3%A9%20x%0D%0APage-ID:%209",
            None,
            warc_like_html.encode(),
        ),
        (None, "about:blank", 1, None),
        *[
            (2, "u", None, b"ab"),
            (3, "u", None, b"ab"),
            (4, "u", None, b"same"),
            (4, "u", None, b"same"),
        ],
        *[(5, "u", 4, None), (6, "", None, b"")],
    ]
    assert_same_rows(
        result_df.select("page_id", "url", "refers_to", "payload").collect(), expected
    )


def test_revisit_references_response_and_file_is_standard_gzip(spark, workspace):
    archive_dir = workspace.path("archive")
    write_pages(
        frame(
            spark, PAGES_SCHEMA, [(2, "u", "<p>once</p>"), (1, "v", "<p>once</p>")]
        ).coalesce(1),
        archive_dir,
    )
    headers = {
        row.headers["warc-type"]: row.headers
        for row in read_records(spark, archive_dir).collect()
    }
    assert headers["revisit"]["warc-refers-to"] == headers["response"]["warc-record-id"]

    (file,) = Path(archive_dir).iterdir()
    decompressed = gzip.decompress(file.read_bytes())
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(b"<p>once</p>"),
    ) == (2, 1)
    with pytest.raises(FileExistsError):
        write_pages(frame(spark, PAGES_SCHEMA, []), archive_dir)


def test_each_record_is_read_once_for_any_split_size(tmp_path):
    payloads = [b"", b"\x1f\x8b\x08" * 9, gzip.compress(b"no record"), b"last"]
    (file := tmp_path / "small.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    assert all(
        read_payloads_by_range(file, split_bytes) == payloads
        for split_bytes in range(1, 200)
    )
    assert (
        next(read_records_in_range(str(file), 0, 1))["headers"]["note"] == "folded line"
    )


def test_archive_nested_in_payload_is_not_parsed_as_records(tmp_path):
    nested_archive = b"".join(
        make_gzip_member(random.Random(n).randbytes(2000)) for n in range(100)
    )
    payloads = [b"first", nested_archive, b"between", nested_archive[:20_000], b"last"]
    (file := tmp_path / "nested.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    assert read_payloads_by_range(file, 7001) == payloads


@pytest.mark.parametrize("split", [500, 3000, 10**6])
def test_corrupt_archive_raises_for_any_split_size(tmp_path, split):
    archive = b"".join(
        make_gzip_member(random.Random(n).randbytes(1000)) for n in range(9)
    )
    for corrupted in (
        archive[:-5],
        archive[:5000] + b"\0\0\0" + archive[5003:],
        b"junk" + archive,
    ):
        (file := tmp_path / "damaged.warc.gz").write_bytes(corrupted)
        with pytest.raises(CorruptArchiveError):
            read_payloads_by_range(file, split)


def test_empty_table_round_trips(spark, workspace):
    assert (
        write_pages(
            frame(spark, PAGES_SCHEMA, []),
            workspace.path("archive"),
            revisit_from_bytes=None,
        )
        == 0
    )
    assert read_pages(spark, workspace.path("archive")).collect() == []
