"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line ending in a content length, that many bytes, and a line feed.
The first record describes the file, and its version determines the fields of the header lines.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.archive_files import read_records, split_http

FILE_DESCRIPTION = "filedesc:"

# Old crawlers left spaces in URLs and content types, and wrote truncated dates.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>[\da-fA-F.:-]+) (?P<date>\d{8,17})"
    r" (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_FIELD_PATTERN = r" (?P<length>\d{1,10})"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_FIELD_PATTERN, re.ASCII),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_FIELD_PATTERN, re.ASCII
    ),
}
_TEXT_FIELDS = [
    "url",
    "ip_address",
    "date",
    "content_type",
    "status",
    "checksum",
    "location",
]
_RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at ``path`` into one row per record, keyed by ``archive`` and ``offset``.

    Each row has the header fields (null if absent from the version or record) and the content,
    split into ``http_head`` and ``payload``. A corrupt section produces one row with an ``error``,
    and parsing resumes at the next header line. An empty file has no records.
    """
    return read_records(spark, path, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Yield the records of a single ARC file or of several concatenated files."""
    version, resyncing = 1, False
    while line := stream.readline():
        if line.isspace():
            continue
        content_start = stream.tell()
        base_record = {"offset": content_start - len(line)}
        text = line.rstrip().decode(errors="replace")
        is_file_header = text.startswith(FILE_DESCRIPTION)
        if is_file_header:
            version = 2 if _HEADER_PATTERNS[2].fullmatch(text) else 1
        header = _HEADER_PATTERNS[version].fullmatch(text)
        if not header:
            if not resyncing:
                yield base_record | {"error": f"not a header line of version {version}"}
            resyncing = True
            continue

        fields = {
            name: None if value in ("", "-") else value
            for name, value in header.groupdict().items()
        }
        length = int(fields.pop("length"))
        content = stream.read(length)
        # Writers disagree on whether the file description's length includes its final line feed.
        resyncing = len(content) < length or not (
            is_file_header or stream.read(1) in b"\r\n"
        )
        if resyncing:
            yield base_record | fields | {
                "error": f"the content is not {length} bytes long"
            }
            stream.seek(content_start)
        else:
            head, payload = split_http(content)
            yield base_record | fields | {
                "version": version,
                "http_head": head,
                "payload": payload,
            }
