"""Tests for ARC parsing and ARC-to-WARC round trips. Hosts and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid

import pytest

from ledgerspark.llm.arc import parse_arc, read_arc
from ledgerspark.llm.warc import convert_arc, parse_warc, read_warc, resolve_revisits
from tests.helpers import rows, values

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made up\r\n\r\n"
# Every byte value, plus sequences that look like ARC and WARC record headers.
EDGE_CASE_BODY = (
    bytes(range(256)) + b"\nhttp://x.invalid/ 1.2.3.4 19990101000000 a/b 3\n"
)
EDGE_CASE_BODY += b"\r\n\r\nWARC/1.1\r\n"


def record(
    version: int, url: str, block: bytes, date="19961104142103", kind="text/html"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        b"%d 0 test\nURL ...\n" % version,
        kind="text/plain",
    )


def test_parses_headers_according_to_arc_version():
    v1_bytes = record(
        1, "http://a.invalid/with space", b"", kind="text/html; charset=x"
    )
    content = (
        make_filedesc_record(1)
        + v1_bytes
        + make_filedesc_record(2)
        + record(2, "http://b.invalid/", HTTP_HEADER + EDGE_CASE_BODY)
    )
    _, v1_record, _, v2_record = parse_arc(io.BytesIO(content))
    assert (v1_record["url"], v1_record["content_type"]) == (
        "http://a.invalid/with space",
        "text/html; charset=x",
    )
    assert (v1_record["version"], v1_record["offset"], v1_record["payload"]) == (
        1,
        len(make_filedesc_record(1)),
        b"",
    )
    assert (v2_record["version"], v2_record["status"], v2_record["location"]) == (
        2,
        "200",
        None,
    )
    assert (v2_record["http_head"], v2_record["payload"]) == (
        HTTP_HEADER,
        EDGE_CASE_BODY,
    )


@pytest.mark.parametrize("declared", [b"3", b"30", b"9999", b"x"])
def test_parser_recovers_after_invalid_record_length(declared):
    malformed = record(1, "http://a.invalid/", b"first\nsecond").replace(
        b" 12\n", b" %s\n" % declared
    )
    parsed = list(
        parse_arc(io.BytesIO(malformed + record(1, "http://b.invalid/", b"whole")))
    )
    assert [row.get("payload", "error" in row) for row in parsed] == [True, b"whole"]

    warc = b"WARC/1.0\r\nContent-Length: %s\r\nNote: a\r\n b\r\n\r\n%s\r\n\r\n"
    parsed = list(
        parse_warc(
            io.BytesIO(warc % (declared, b"first\nsecond") + warc % (b"5", b"whole"))
        )
    )
    assert [row.get("payload", "error" in row) for row in parsed] == [True, b"whole"]
    assert parsed[1]["headers"]["note"] == "a b"


@pytest.mark.parametrize("compress", [True, False])
def test_conversion_preserves_content_and_generates_warc_headers(
    spark, tmp_path, compress
):
    captures = {
        "http://later.invalid/": (HTTP_HEADER, EDGE_CASE_BODY, "20010203", "revisit"),
        "http://first.invalid/": (
            HTTP_HEADER,
            EDGE_CASE_BODY,
            "19991231235959",
            "response",
        ),
        "http://small.invalid/1": (HTTP_HEADER, b"x" * 99, "20010203", "response"),
        "http://small.invalid/2": (HTTP_HEADER, b"x" * 99, "20010203", "response"),
        "http://empty.invalid/": (HTTP_HEADER, b"", "20010231", "response"),
        "http://long.invalid/": (
            HTTP_HEADER,
            EDGE_CASE_BODY * 20_000,
            "20010203",
            "response",
        ),
        "ftp://file.invalid/": (b"", EDGE_CASE_BODY, "20010203", "resource"),
        "dns:name.invalid": (b"", b"192.0.2.1", "20010203", "response"),
    }
    (source := tmp_path / "arc").mkdir()
    for version, encode in ((1, bytes), (2, gzip.compress)):
        file_captures = list(captures.items())[version - 1 :: 2]
        records = [
            record(version, url, head + body, date)
            for url, (head, body, date, _) in file_captures
        ]
        (source / f"{version}.arc").write_bytes(
            b"".join(map(encode, [make_filedesc_record(version), *records]))
        )
    (source / "cut.arc.gz").write_bytes(gzip.compress(make_filedesc_record(1))[:20])

    target = str(tmp_path / "warc")
    corrupt_df = convert_arc(read_arc(spark, str(source)), target, compress=compress)
    assert [name for (name,) in values(corrupt_df, "archive")] == [
        f"file:{source}/cut.arc.gz"
    ]
    warc_rows = rows(resolve_revisits(read_warc(spark, target), "payload"))
    assert [row["error"] for row in warc_rows] == [None] * (len(captures) + 2)
    by_url = {
        row["target_uri"]: row | {"headers": dict(row["headers"])} for row in warc_rows
    }
    assert by_url.pop(None)["record_type"] == "warcinfo"
    for url, (head, payload, _, record_type) in captures.items():
        actual = by_url[url]
        assert (actual["http_head"], actual["original"]["payload"]) == (head, payload)
        assert actual["record_type"] == record_type
        digest = hashlib.sha256(payload).hexdigest()
        assert actual["headers"]["warc-payload-digest"] == f"sha256:{digest}"

    revisit = by_url["http://later.invalid/"]
    original = by_url["http://first.invalid/"]
    name = f"file:{source}/1.arc#{len(make_filedesc_record(1))}"
    assert revisit["record_id"] == f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
    assert (revisit["payload"], revisit["refers_to"]) == (b"", original["record_id"])
    assert revisit["headers"]["warc-date"] == "2001-02-03T00:00:00Z"
    assert revisit["headers"]["warc-refers-to-date"] == "1999-12-31T23:59:59Z"
    assert (
        by_url["http://empty.invalid/"]["headers"]["warc-date"]
        == "1970-01-01T00:00:00Z"
    )


def test_duplicates_become_revisits_and_digest_mismatch_is_reported(spark, tmp_path):
    (tmp_path / "same.arc").write_bytes(
        record(1, "http://a.invalid/", HTTP_HEADER + EDGE_CASE_BODY) * 3
    )
    records_df = read_arc(spark, str(tmp_path / "same.arc")).selectExpr(
        "*", "1 AS original", "2 AS digest"
    )
    convert_arc(records_df, str(tmp_path / "warc"), compress=False)
    (path,) = (tmp_path / "warc").glob("part-*")
    (tmp_path / "altered.warc").write_bytes(path.read_bytes().replace(b"ABC", b"CBA"))
    assert values(
        read_warc(spark, str(tmp_path / "altered.warc")), "record_type", "error"
    ) == [
        ("response", "the block does not have its digest"),
        ("revisit", None),
        ("revisit", None),
    ]


def test_empty_archive_has_no_records(spark, tmp_path):
    (tmp_path / "empty.arc").touch()
    assert convert_arc(
        read_arc(spark, str(tmp_path / "empty.arc")), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
