"""Tests for WARC I/O and derivatives. Responses are synthetic, and some are intentionally corrupt."""

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from pledgeline.llm.derivatives import build_derivatives
from pledgeline.llm.warc import (
    GZIP_BY_RECORD,
    read_records,
    split_records,
    stream_records,
    write_records,
)
from tests.llm.support import table
from tests.support import assert_same_rows, session_settings

PAGE = "<title> Café  page </title><meta name=author content=Jo><p>Café <a href='/a?x=1&amp;y'>one</a><img src=i.png>"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def digest(data):
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def record(name, body, *http_headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = [
        *(
            "WARC/1.0",
            f"WARC-Type: {kind}",
            f"WARC-Record-ID: <{name}>",
            "WARC-Date: 2020-02-02T02:02:02Z",
        ),
        *(
            f"WARC-Target-URI: http://example.org/{name}",
            f"WARC-Block-Digest: {digest(block)}",
        ),
        *("X-Note: folded", "\tvalue", f"Content-Length: {len(block)}", "", ""),
    ]
    return "\r\n".join(header).encode() + block


def encode_chunked(body):
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (body[:9], body[9:], b"")
    )


def parse_record(raw_record):
    header, _, block = raw_record.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]),
        block,
    )


RECORDS = [
    record("page", PAGE.encode(), HTML_CONTENT_TYPE, "Set-Cookie: a", "Set-Cookie: b"),
    record(
        "packed",
        encode_chunked(gzip.compress(PAGE.encode())),
        HTML_CONTENT_TYPE,
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ),
    record(
        "latin",
        b"<meta charset=ISO-8859-1>" + PAGE.encode("latin-1"),
        HTML_CONTENT_TYPE,
    ),
    record("unknown-charset", PAGE.encode(), f"{HTML_CONTENT_TYPE}; charset=base64"),
    record("plain", b"a  b\r\n\r\nWARC/1.0\r\n\xff", "Content-Type: text/plain"),
    record("long", b"<p>" + b"word " * 500_000, HTML_CONTENT_TYPE),
    *[record("empty", b"", HTML_CONTENT_TYPE)] * 2,
    record("image", bytes(range(256)), "Content-Type: image/png"),
    record("corrupt", b"not gzip", HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
    record("request", b"", kind="request"),
]


@pytest.fixture(scope="module")
def derived(spark):
    records = [
        *RECORDS,
        record("cut", PAGE.encode(), HTML_CONTENT_TYPE)[:-30],
        None,
        b"",
        b"junk",
    ]
    return build_derivatives(
        table(spark, [(rec,) for rec in records], "record binary")
    ).collect()


def test_extracts_text_from_every_readable_body(derived):
    texts = [
        (row.refers_to, parse_record(row.record)[1].decode())
        for row in derived
        if row.warc_type == "conversion"
    ]
    expected = [
        (f"<{name}>", "Café one")
        for name in ("page", "packed", "latin", "unknown-charset")
    ]
    expected += [
        ("<plain>", "a  b\r\n\r\nWARC/1.0\r\n�"),
        ("<long>", ("word " * 500_000).strip()),
    ]
    assert_same_rows(
        texts, [*expected, ("<empty>", ""), ("<empty>", ""), ("<cut>", "Café")]
    )


def test_reports_corrupt_records_and_skips_non_response_types(derived):
    metadata = [row for row in derived if row.warc_type == "metadata"]
    problems = [
        (row.refers_to, row.problem.partition(":")[0])
        for row in metadata
        if row.problem
    ]
    assert len(metadata) == 14
    assert_same_rows(
        problems,
        [
            ("<corrupt>", "unreadable body"),
            ("<cut>", "wrong length"),
            *[(None, "not a WARC record")] * 3,
        ],
    )
    digests_match = {
        row.refers_to: json.loads(parse_record(row.record)[1])["Envelope"].get(
            "Digests-Match"
        )
        for row in metadata
    }
    assert digests_match["<page>"] and not digests_match["<cut>"]


def test_derivatives_are_well_formed_and_linked(derived):
    rows_by_id = {row.record_id: row for row in derived}
    for row in derived:
        fields, block = parse_record(row.record)
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            digest(block),
        )
        assert (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")) == (
            row.record_id,
            row.refers_to,
        )
        if concurrent_row := rows_by_id.get(fields.get("WARC-Concurrent-To")):
            assert (concurrent_row.concurrent_to, concurrent_row.refers_to) == (
                row.record_id,
                row.refers_to,
            )
        assert concurrent_row or row.warc_type == "metadata"


def test_metadata_preserves_source_headers_and_digests(derived):
    (row,) = (
        row
        for row in derived
        if (row.refers_to, row.warc_type) == ("<page>", "metadata")
    )
    envelope = json.loads(parse_record(row.record)[1])["Envelope"]
    http = envelope["HTTP-Response-Metadata"]
    assert {"name": "X-Note", "value": "folded value"} in envelope["WARC-Headers"]
    assert [header["value"] for header in http["Headers"]] == ["text/html", "a", "b"]
    assert (
        envelope["Block-Digest"]
        == row.source_block_digest
        == digest(RECORDS[0].partition(b"\r\n\r\n")[2])
    )
    assert http["Entity-Digest"] == row.source_payload_digest == digest(PAGE.encode())
    assert http["HTML-Metadata"] == {
        "Title": "Café page",
        "Metas": [{"name": "author", "value": "Jo"}],
        "Links": [{"tag": "a", "url": "/a?x=1&y"}, {"tag": "img", "url": "i.png"}],
    }


@pytest.mark.parametrize("compression", ["gzip", GZIP_BY_RECORD, "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    write_records(
        table(spark, [(rec,) for rec in (*RECORDS, None)], "record binary"),
        f"{tmp_path}/out",
        compression,
    )
    assert sorted(
        row.record for row in read_records(spark, f"{tmp_path}/out").collect()
    ) == sorted(RECORDS)


def test_gzip_by_record_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [record("huge", bytes(1 << 24)), *RECORDS]
    write_records(
        table(spark, [(rec,) for rec in records], "record binary"),
        f"{tmp_path}/out",
        GZIP_BY_RECORD,
    )
    members = []
    for file in (tmp_path / "out").glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(rec + b"\r\n\r\n" for rec in records)


def test_split_records_reads_up_to_truncated_gzip_member():
    content = b"".join(gzip.compress(rec + b"\r\n\r\n") for rec in RECORDS[:2])
    assert list(split_records(content)) == [
        (0, RECORDS[0]),
        (len(RECORDS[0]) + 4, RECORDS[1]),
    ]
    assert [rec for _, rec in split_records(content[:-99])] == [RECORDS[0], None]


def test_stream_records_matches_read_records(spark, tmp_path):
    bodies = [
        b"\r\n\r\n" + RECORDS[0],
        b"\r\n\r\r\n\r\n\r" * 30_000,
        b"x\r\n",
        b"x\r\n\r\n",
        b"",
    ]
    for index, body in enumerate(bodies):
        members = [rec + b"\r\n\r\n" for rec in (*RECORDS, record("last", body))]
        (tmp_path / f"by-record-{index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, members))
        )
    (tmp_path / "cut-short.warc.gz").write_bytes(
        gzip.compress(b"stray\n" + RECORDS[0][:-9])
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        streamed_rows, whole_file_rows = (
            reader(spark, str(tmp_path))
            .selectExpr("substring_index(file, '/', -1)", "offset", "md5(record)")
            .collect()
            for reader in (stream_records, read_records)
        )
    assert (
        len(streamed_rows)
        == len(bodies) * (len(RECORDS) + 1) + 1
        == stream_records(spark, str(tmp_path)).count()
    )
    assert_same_rows(streamed_rows, whole_file_rows)


def test_stream_records_rejects_uncompressed_archive_split_across_partitions(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes((RECORDS[0] + b"\r\n\r\n") * 5)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(PySparkException, match="not gzipped"):
            stream_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_derivatives(spark):
    assert build_derivatives(table(spark, [], "record binary")).collect() == []
