"""Tests for WARC I/O: round trips, revisit records and corrupt files."""

import gzip
import hashlib
import io
import random

import pytest

from tallymark.llm.warc import extract_page_id, read_warc, write_warc
from tallymark.llm.warc_records import format_record, read_records, sha1_label
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(payload, **headers):
    return gzip.compress(format_record({"WARC-Type": "resource", **headers}, payload))


def round_trip_warc(spark, tmp_path, rows, stream_from=("file",), **options):
    archive_dir = str(tmp_path / "my archives")
    write_warc(
        with_conflicting_columns(
            create_dataframe(spark, rows, PAGES_SCHEMA).repartition(2)
        ),
        archive_dir,
        **options,
    )
    records = read_warc(spark, archive_dir, stream_from=stream_from)
    return records.select(
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "target_uri",
        "payload",
    )


@pytest.mark.parametrize("stream_from", [("file",), ()])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, no_broadcast, stream_from
):
    edge_case_html = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (5, "http://a/", "same"),
        (-2, "http://b/x y\r\nWARC-Type: no", "same"),
        (-2, "http://b/", "same"),
        (None, "http://c/", "same"),
        (7, None, None),
        (8, "", ""),
        (9, "http://d/é", edge_case_html),
    ]
    assert_rows(
        round_trip_warc(spark, tmp_path, rows, stream_from),
        [
            (5, "revisit", -2, "http://a/", b""),
            (-2, "response", None, "http://b/x%20y%0D%0AWARC-Type:%20no", b"same"),
            (-2, "response", None, "http://b/", b"same"),
            (None, "revisit", -2, "http://c/", b""),
            (7, "response", None, "about:blank", b""),
            (8, "revisit", 7, "about:blank", b""),
            (9, "response", None, "http://d/%C3%A9", edge_case_html.encode()),
        ],
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=3).collect()
    assert {row[0] for row in records if row.record_type == "revisit"} == {4}


def test_large_page_is_written_as_valid_gzip(spark, tmp_path):
    html = "<p>long</p>" * 1_600_000
    records = round_trip_warc(
        spark, tmp_path, [(1, "u", html), (2, "u", "x"), (3, "u", "y")]
    ).collect()
    assert sorted(len(row.payload) for row in records) == [1, 1, len(html)]
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 3


def test_empty_input_returns_no_records(spark, tmp_path):
    assert_rows(round_trip_warc(spark, tmp_path, []), [])


# Each of these gzip members is intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_gzip_member(b"text")[:-9] + b"\xff" * 9, "gzip"),
        (b"junk \x1f\x8b\x08 between members", "gzip"),
        (make_gzip_member(random.Random(0).randbytes(40_000))[:20_000], "gzip"),
        (gzip.compress(b"GIF89a"), "not a WARC"),
        (
            gzip.compress(format_record({}, b"text").replace(b"th: 4", b"th: 5")),
            "frame",
        ),
        (
            gzip.compress(format_record({}, b"text").replace(b"text", b"test")),
            "block digest",
        ),
        (
            make_gzip_member(b"text", **{"WARC-Payload-Digest": sha1_label(b"other")}),
            "payload digest",
        ),
    ],
    ids=range(7),
)
def test_reader_recovers_after_corrupt_member(damaged, error):
    first_member = make_gzip_member(b"first")
    records = list(
        read_records(io.BytesIO(first_member + damaged + make_gzip_member(b"last")))
    )
    assert [record.offset for record in records] == [
        0,
        len(first_member),
        len(first_member + damaged),
    ]
    assert error in records[1].error
    assert (records[2].payload, records[2].error) == (b"last", None)


def test_parses_folded_headers_and_sha256_digests():
    digest = "SHA-256:" + hashlib.sha256(b"text").hexdigest()
    archive = make_gzip_member(
        b"text", **{"warc-payload-digest": digest, "Note": "one\r\n\ttwo"}
    )
    [record] = read_records(io.BytesIO(archive))
    assert (record.error, record.headers["note"]) == (None, "one two")


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut off")[:-20]
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False).filter("error is null").count()
        == 1
    )
    with pytest.raises(Exception, match="the file ends inside it"):
        read_warc(spark, str(tmp_path)).collect()


def test_single_partition_is_split_into_files_by_size(spark, tmp_path):
    rows = [(page_id, None, f"{page_id:09}" * 1000) for page_id in range(40)]
    pages = create_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(1)
    archive_dir = tmp_path / "archives"
    write_warc(pages, str(archive_dir), bytes_per_file=100_000)
    sizes = [
        len(gzip.decompress(file.read_bytes()))
        for file in archive_dir.glob("*.warc.gz")
    ]
    assert len(sizes) == 4 and max(sizes) <= 100_000
    payloads = read_warc(spark, str(archive_dir)).select("payload")
    assert_rows(payloads, [(html.encode(),) for *_, html in rows])
