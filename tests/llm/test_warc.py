"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ledgerloom.llm import warc_format
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.jobs import warc_round_trip
from ledgerloom.llm.warc import (
    chunk_pages,
    describe_records,
    read_archives,
    write_archives,
)
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns, generate_text, to_sorted_tuples

PAGES = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def create_paths_df(spark, path, content):
    path.write_bytes(content)
    return spark.createDataFrame([(path.as_uri(),), (None,)], "path string")


def build_external_record(payload, digest_input):
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-RECORD-ID: <urn:made-up:1>\r\n"
        f"content-type: application/http;\r\n\tmsgtype=response\r\ncontent-length: {len(block)}\r\n"
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(digest_input).digest()).decode()}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_matches_brute_force_on_samples(spark, sample_archive):
    pages = (
        read_table(spark, sample_archive, "pages").select("page_id", "html").collect()
    )
    assert to_sorted_tuples(warc_round_trip(spark, sample_archive)) == to_sorted_tuples(
        brute_force.archive_report(pages)
    )


def test_round_trip_supports_viewfs_mount_configured_only_in_spark(
    spark, corpus, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./mounted", tmp_path.as_uri()
    )
    data_dir = corpus(pages=spark.createDataFrame([(1, None, "page")], PAGES))
    report_df = warc_round_trip(
        spark, data_dir, out_dir="viewfs://made-up/mounted/archives"
    )
    assert to_sorted_tuples(report_df) == [(1, 4, sha256(b"page"), "response", None)]
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 1


def test_oversized_http_header_raises_instead_of_parsing_as_payload(monkeypatch):
    monkeypatch.setattr(warc_format, "_MAX_HEAD_BYTES", 400)
    http_header = b"HTTP/1.0 200 OK\r\nCookie: " + b"x" * 400 + b"\r\n\r\n"
    fields = {"WARC-Record-ID": "<urn:made-up:1>", "Content-Type": "application/http"}
    with pytest.raises(warc_format.MalformedArchive, match="a head is longer"):
        next(
            warc_format.records(
                io.BytesIO(
                    warc_format.build_record_header(fields, len(http_header))
                    + http_header
                )
            )
        )


def test_round_trip_reports_every_page(spark, corpus):
    large_html = generate_text(1, 40_000)
    threshold_html = "é" * 50
    small_html = "x" * 99
    cases = [
        (5, large_html, 2),
        (2, large_html, None),
        (9, large_html, 2),
        (None, large_html, 2),
        (10, f"{large_html}.", None),
    ]
    cases += [
        (11, threshold_html, None),
        (11, threshold_html, 11),
        (12, threshold_html, 11),
    ]
    cases += [
        (13, small_html, None),
        (14, small_html, None),
        (15, None, None),
        (16, "", None),
        (-1, RECORD_LIKE_PAYLOAD, None),
    ]
    urls = [None, "", "https://example.org/ü?a=1 b\r\nWARC-Type: revisit"]
    pages_df = spark.createDataFrame(
        [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(cases)],
        PAGES,
    )
    expected = [
        (
            page_id,
            len(data := (html or "").encode()),
            sha256(data),
            "response" if refers_to is None else "revisit",
            refers_to,
        )
        for page_id, html, refers_to in cases
    ]
    assert to_sorted_tuples(
        warc_round_trip(spark, corpus(pages=pages_df))
    ) == to_sorted_tuples(expected)


def test_payloads_round_trip_across_chunk_sizes_with_cumulative_digests(spark, folder):
    htmls = [generate_text(n, 30 * n) for n in range(8)]
    pages_df = spark.createDataFrame(
        [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls * 2)],
        PAGES,
    )
    files_df = write_archives(
        chunk_pages(pages_df, chunk_bytes=100), f"{folder} ü", file_bytes=1500
    )
    chunks_df = read_archives(files_df, chunk_bytes=64).checkpoint()

    payloads = {}
    for chunk in chunks_df.orderBy("chunk_number").collect():
        prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 64 and (
            chunk.payload_bytes,
            chunk.payload_digest,
        ) == (len(prefix), sha256(prefix))
    html_by_page = {
        row.page_id: payloads[row.record_id].decode()
        for row in describe_records(chunks_df).collect()
    }
    assert html_by_page == dict(enumerate(htmls + [""] * 8))

    paths = list(Path(f"{folder} ü").iterdir())
    n_gzip_members = 0
    assert len(paths) == files_df.count() > 1
    for remaining in map(Path.read_bytes, paths):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and re.search(
                rb"WARC-Date: \d{4}-.{14}Z", header
            )
            assert (
                block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )
            remaining = decompressor.unused_data
            n_gzip_members = n_gzip_members + 1
    assert n_gzip_members == 16
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, f"{folder} ü")


@pytest.mark.parametrize("waves", [1, 3])
def test_writes_each_record_once_and_resolves_revisits_across_batches(
    spark, folder, waves
):
    pages_df = spark.createDataFrame(
        [(n, None, generate_text(n % 2, 50)) for n in range(30)], PAGES
    )
    files_df = write_archives(
        chunk_pages(with_conflicting_columns(pages_df), chunk_bytes=100),
        folder,
        waves=waves,
    )
    records_df = describe_records(read_archives(files_df)).select(
        "page_id", "refers_to"
    )
    assert to_sorted_tuples(records_df) == to_sorted_tuples(
        (n, n % 2 if n > 1 else None) for n in range(30)
    )


def test_reads_archives_from_external_writers(spark, tmp_path):
    (chunk,) = read_archives(
        create_paths_df(
            spark, tmp_path / "plain.warc", build_external_record(b"hello", b"hello")
        )
    ).collect()
    assert (chunk.record_id, chunk.data, chunk.http_head) == (
        "<urn:made-up:1>",
        b"hello",
        b"HTTP/1.0 200 OK\r\n\r\n",
    )
    assert chunk.headers["Content-Type"] == "application/http; msgtype=response"


# These archives are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        build_external_record(b"hi", b"ho"),
        build_external_record(b"hi", b"hi")[:-5],
        gzip.compress(b"WARC/1.0\r\n")[:-9],
        b"<p>",
    ],
    ids=["wrong digest", "cut off", "cut-off gzip", "no archive"],
)
def test_malformed_archive_error_includes_file_path(spark, tmp_path, content):
    with pytest.raises(PythonException, match=r"MalformedArchive: \S+damaged\.warc"):
        read_archives(
            create_paths_df(spark, tmp_path / "damaged.warc", content)
        ).collect()
