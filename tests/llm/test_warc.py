"""Test WARC round trips, and the capture index against an in-memory sort. All pages and URLs are synthetic."""

import gzip
import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epimart.llm.capture_index import (
    summarize_captures,
    loser_tree_merge,
    merge_index,
    url_key,
)
from epimart.llm.warc import read_archives, restore_pages, write_archives
from epimart.llm.warc_format import build_compressed_record, parse_records
from epimart.operators.rows import create_literal_df
from epimart.runtime.scratch import stage
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import sort_rows, prose, with_clashing_columns

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "é" * 50)
        for page_id in (10, 9, -3, None)
    ),
    *((page_id, None, "x" * 99) for page_id in (20, 21)),
    (30, "", None),
    (31, "http://example.org/ü", ""),
    (32, "http://example.org/", RECORD_LIKE_PAYLOAD),
    (32, "http://example.org/", RECORD_LIKE_PAYLOAD),
    (33, "http://example.org/long", prose(0, 300_000)),
]


def pages(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archives"))
    assert write_archives(pages(spark, PAGES), archive_dir) == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), archive_dir)
    return stage(read_archives(spark, archive_dir))


def test_round_trip_preserves_all_pages(records):
    assert collect_sorted_rows(restore_pages(records)) == sort_rows(
        (*row[:2], row[2] or "") for row in PAGES
    )
    payloads = ((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    expected = sort_rows(
        (page_id, len(data), hashlib.sha256(data).hexdigest())
        for page_id, data in payloads
    )
    assert (
        collect_sorted_rows(records, "page_id", "payload_bytes", "payload_digest")
        == expected
    )


def test_deduplicates_only_payloads_of_at_least_100_bytes(records):
    revisits = collect_sorted_rows(
        records.filter("record_type = 'revisit'"), "page_id", "refers_to", "payload"
    )
    assert revisits == [(9, -3, None), (10, -3, None), (None, -3, None)]


def test_each_record_is_a_standalone_gzip_member(records):
    for archive, offset, length, record_type in collect_sorted_rows(
        records, "archive", "offset", "length", "record_type"
    ):
        record = gzip.decompress(
            Path(urlparse(archive).path).read_bytes()[offset : offset + length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n".encode()
        ) and record.endswith(b"\r\n\r\n")


def test_dates_are_utc_and_urls_cannot_inject_headers(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Asia/Jakarta")
    fetched_at = F.lit("2024-05-06 07:08:09").cast("timestamp")
    write_archives(
        pages(spark, [(1, "a b\r\nWARC-Type: x", "")]).withColumn(
            "fetched_at", fetched_at
        ),
        str(tmp_path),
    )
    expected = [("a%20b%0D%0AWARC-Type:%20x", "2024-05-06T00:08:09Z")]
    assert (
        collect_sorted_rows(read_archives(spark, str(tmp_path)), "url", "date")
        == expected
    )


def test_empty_input_produces_no_archive_and_empty_index(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert merge_index(read_archives(spark, str(tmp_path))).isEmpty()


def test_parses_uncompressed_and_gzipped_archives_and_rejects_truncated_input():
    members = build_compressed_record(
        {"WARC-Type": "warcinfo"}, b"one", 1
    ) + build_compressed_record({}, b"two", 1)
    uncompressed = gzip.decompress(members)
    for archive in (members, uncompressed, gzip.compress(uncompressed)):
        assert [record.block for record in parse_records(archive)] == [b"one", b"two"]
        with pytest.raises(ValueError, match="record"):
            list(parse_records(archive[:-3]))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@www.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b": "org,example)/a%20b",
        "": ")/",
        None: None,
    }
    assert (
        dict(
            create_literal_df(spark, zip(expected_keys), "url string")
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected_keys
    )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    expected = sorted(
        (key, run_index, position)
        for run_index, keys in enumerate(runs)
        for position, key in enumerate(keys)
    )
    assert list(loser_tree_merge(runs)) == [
        (run_index, position) for _, run_index, position in expected
    ]


def test_index_is_sorted_and_hot_url_spans_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    captures_df = spark.range(0, 6000, 1, 7).selectExpr(
        "if(id % 50 = 1, NULL, concat('http://example.org/', if(id % 3 = 0, 7, id % 700))) AS url",
        "if(id % 70 = 0, NULL, concat(2000 + id % 23, '-01-01T00:00:00Z')) AS date",
        "concat('file', id % 11) AS archive",
        "id DIV 2 AS offset",
        "string(id % 2) AS payload_digest",
    )
    index_df = stage(
        merge_index(with_clashing_columns(captures_df), 100).withColumn(
            "task", F.spark_partition_id()
        )
    )
    rows = collect_sorted_rows(
        index_df, "position", "url_key", "date", "archive", "offset"
    )
    sort_keys = [
        (key or "", date or "", archive, offset)
        for _, key, date, archive, offset in rows
    ]
    assert [row[0] for row in rows] == list(range(6000)) and sort_keys == sorted(
        sort_keys
    )
    hot_url_df = index_df.filter("url_key = 'org,example)/7'")
    assert len(set(collect_sorted_rows(hot_url_df, "task"))) > 4
    assert collect_sorted_rows(
        summarize_captures(hot_url_df), "captures", "versions"
    ) == [(hot_url_df.count(), 2)]
