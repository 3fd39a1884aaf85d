"""Tests for writing, normalising and reading WARC archives."""

import gzip
import zlib
from hashlib import sha1

import pytest

from cellweave import cli
from cellweave.llm import jobs, jobs_sql, warc
from tests.llm.corpus import LONG_TEXT, NO_BROADCAST
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", b"software: test"),
        make_warc_record(
            "resource", bytes(range(256)) * 9000, "WARC-Target-URI: a:\r\n\tfolded\r\n"
        ),
        make_warc_record("metadata", b""),
        make_warc_record("resource", FAKE_WARC_HEADER.encode()),
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out%20put"
    source.mkdir()
    content = b"".join(records)
    (source / "one.warc.gz").write_bytes(gzip.compress(content))
    (source / "two.warc.gz").write_bytes(
        gzip.compress(content[:99]) + gzip.compress(content[99:])
    )
    argv = ["normalise_archives", "--input", str(source), "--output", str(target)]
    cli.run(spark, cli.parse_arguments(argv, [jobs]))
    report = spark.read.parquet(str(target / "_report"))
    assert_rows(report, [("one.warc.gz", 4, None), ("two.warc.gz", 4, None)])

    index = warc.read_index(spark, str(target))
    for (name, offset, length, *_), expected in zip(
        collect_sorted_rows(index), records * 2, strict=True
    ):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(
                (target / name).read_bytes()[offset : offset + length]
            )
            == expected
        )
        assert decompressor.eof and not decompressor.unused_data
    assert gzip.decompress((target / "two.warc.gz").read_bytes()) == content
    filtered_df = warc.read_records(index.filter("url = 'a: folded'"), str(target))
    assert_rows(filtered_df.select("payload"), [(bytes(range(256)) * 9000,)] * 2)


def test_corrupt_archives_are_reported_and_produce_no_output(spark, tmp_path):
    valid_record = make_warc_record("resource", b"payload" * 100)
    # Every archive except "good" is deliberately corrupt.
    archives = {
        "cut_stream": gzip.compress(valid_record)[:-12],
        "cut_record": gzip.compress(valid_record + valid_record[:-50]),
        "not_gzip": valid_record,
        "not_warc": gzip.compress(b"hello\r\n\r\n"),
        "good": gzip.compress(valid_record),
    }
    (tmp_path / "in").mkdir()
    for name, content in archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    report = collect_sorted_rows(
        warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert len(report) == 5 and [row[0] for row in report if row[2] is None] == [
        "good.warc.gz"
    ]
    output_files = {file.name for file in (tmp_path / "out").iterdir()}
    assert output_files == {"good.warc.gz", "good.warc.gz.idx"}


@pytest.mark.parametrize("folders", [["", "a/", "b/deep er/"], ["day=1/", "day=2/"]])
def test_same_filename_in_different_subdirectories_does_not_collide(
    spark, tmp_path, folders
):
    names = [f"{folder}crawl.warc.gz" for folder in folders]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(make_warc_record("resource", name.encode()))
        )
    target = str(tmp_path / "out")
    report = warc.normalise(spark, f"{tmp_path}/in/", target)
    assert_rows(report, [(name, 1, None) for name in names])
    records = warc.read_records(warc.read_index(spark, target), target)
    assert_rows(records.select("payload"), [(name.encode(),) for name in names])
    single_file_report = warc.normalise(
        spark, str(tmp_path / "in" / names[-1]), str(tmp_path / "single")
    )
    assert_rows(single_file_report, [("crawl.warc.gz", 1, None)])


def test_malformed_numbers_and_digests_read_as_null(spark, tmp_path):
    # These header values are deliberately malformed.
    values = [
        ("9" * 19, "1" * 32),
        ("9" * 5000, "z" * 40),
        ("x", "abcd"),
        ("-", "é" * 32),
    ]
    extra_headers = [
        "Page-ID: {}\r\nWARC-Payload-Digest: sha1:{}\r\n".format(*pair)
        for pair in values
    ]
    source = tmp_path / "odd.warc.gz"
    target = str(tmp_path / "out")
    source.write_bytes(
        gzip.compress(
            b"".join(
                make_warc_record("revisit", b"", headers) for headers in extra_headers
            )
        )
    )
    warc.normalise(spark, str(source), target)
    records = warc.read_records(warc.read_index(spark, target), target)
    assert_rows(
        records.select("page_id", "payload_digest"), [(None, None)] * len(values)
    )


def round_trip(pages, base_dir):
    warc.write_archives(pages, f"{base_dir}/whole")
    warc.normalise(pages.sparkSession, f"{base_dir}/whole", f"{base_dir}/cut")
    return warc.read_records(
        warc.read_index(pages.sparkSession, f"{base_dir}/cut"), f"{base_dir}/cut"
    )


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST])
def test_edge_case_pages_and_revisit_records_round_trip(spark, tmp_path, plan):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    cases = [
        (1, at_threshold, 3),
        (3, at_threshold, None),
        (3, at_threshold, None),
        (-2, at_threshold, 3),
        (None, at_threshold, 3),
        (4, below_threshold, None),
        (5, below_threshold, None),
        (6, None, None),
        (7, "", None),
        (8, FAKE_WARC_HEADER, None),
        (9, LONG_TEXT, None),
    ]
    urls = [None, "http://a.example/é \r\nPage-ID: 0", *["http://b.example/"] * 9]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(case[0], url, case[1], "x") for case, url in zip(cases, urls)],
    )
    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                sha1(payload).hexdigest(),
                stored_payload,
            )
        )
    with settings(spark, plan):
        assert_rows(round_trip(pages, tmp_path).drop("url"), expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(make_df(spark, PAGES_SCHEMA, []), tmp_path).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(jobs_sql.WARC_ROUND_TRIP_SQL, corpus_dir)
    assert_same_table(jobs.warc_round_trip(spark, corpus_dir).toArrow(), expected)
