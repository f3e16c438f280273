"""Test WARC archive round trips and the grouping of records into captures."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from spreadhouse.llm import queries
from spreadhouse.llm.captures import (
    archive_pages,
    extract_archived_pages,
    assemble_captures,
)
from spreadhouse.llm.tables import read_corpus_table
from spreadhouse.llm.warc import read_warc
from tests.llm.corpus import documents
from tests.support import collect_multiset, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, record_id, *concurrent_ids, block=b"", headers=()):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    lines += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header_text.encode() + block + b"\r\n\r\n"


def members(captures_df):
    def get_record_ids(records):
        return [record.record_id.strip("<>") for record in records if record]

    return sorted(
        (
            get_record_ids([row.response]),
            get_record_ids(row.requests),
            get_record_ids(row.metadata),
        )
        for row in captures_df.collect()
    )


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "🙂 long " * 400_000
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: z", warc_like_html),
        (7, "http://b.example/?q=1#top", warc_like_html),
        (2, None, None),
        (3, "no scheme", ""),
        (None, "http://c.example/", ""),
        (4, "http://d.example/", long_html),
        (4, "http://d.example/", long_html),
    ]
    archive_dir = str(tmp_path / "an archive%20[1]")
    archive_pages(documents(spark, rows, PAGE_SCHEMA), archive_dir)
    pages_df = extract_archived_pages(assemble_captures(read_warc(spark, archive_dir)))

    def build_expected_page(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            digest(payload),
            payload,
            3,
        )

    assert collect_multiset(pages_df) == Counter(
        [
            build_expected_page(
                1,
                "http://a.example/x%20y%0D%0AWARC-Type:%20z",
                warc_like_html,
                refers_to=7,
            ),
            build_expected_page(7, "http://b.example/?q=1#top", warc_like_html),
            build_expected_page(2, "about:invalid", "", refers_to=3),
            build_expected_page(3, "no%20scheme", ""),
            build_expected_page(None, "http://c.example/", "", refers_to=3),
            build_expected_page(4, "http://d.example/", long_html),
        ]
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(warc_like_html.encode()) == 1
    assert archive_bytes.count(f"WARC-Payload-Digest: sha1:{digest(b'')}".encode()) == 3
    with pytest.raises(FileExistsError):
        archive_pages(documents(spark, rows, PAGE_SCHEMA), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    archive_pages(
        documents(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    type_counts = collect_multiset(read_warc(spark, str(tmp_path)), "record_type")
    assert (type_counts["response",], type_counts["revisit",]) == (3, 1)


def test_resolves_links_bidirectionally_and_transitively_across_files(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("response", "a", "a-request"),
        record("metadata", "b-far", "b-request"),
        record("metadata", "shared", "b", "a"),
        record("request", "orphan", "missing"),
    ]
    second_records = [
        record("request", "a-request"),
        record("resource", "b", block=b"file"),
        *[record("request", "b-request", "b")] * 2,
        record("response", "alone"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    assert members(assemble_captures(read_warc(spark, str(tmp_path)))) == [
        ([], ["orphan"], []),
        (["a"], ["a-request"], ["shared"]),
        (["alone"], [], []),
        (["b"], ["b-request"], ["b-far"]),
    ]


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_ids = [f"note{n}" for n in range(200)]
    records = [
        record("response", "hot"),
        *(record("metadata", record_id, "hot") for record_id in metadata_ids),
    ]
    (tmp_path / "hot.warc").write_bytes(b"".join(records))
    parts = members(assemble_captures(read_warc(spark, str(tmp_path)), max_nested=20))
    assert sorted(
        record_id for _, _, metadata in parts for record_id in metadata
    ) == sorted(metadata_ids)
    assert [record_id for response, _, _ in parts for record_id in response] == ["hot"]
    assert max(len(metadata) for _, _, metadata in parts) < 40


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "a", block=b"0123456789")[:-9]
    )
    with pytest.raises(Exception, match="record 1 of .*cut.warc is cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    archive_pages(documents(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        extract_archived_pages(
            assemble_captures(read_warc(spark, str(tmp_path)))
        ).count()
        == 0
    )


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    pages = collect_tuples(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    expected = Counter(
        (page_id, len(html.encode()), digest(html.encode())) for page_id, html in pages
    )
    result_df = queries.page_archive(spark, sample_dir)
    assert (
        collect_multiset(result_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
