"""Convert legacy ARC archives to WARC 1.1 (ISO 28500) and read WARC archives."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.arc import FILE_DESCRIPTION
from ledgerspark.llm.archive_files import read_records, split_http, write_records
from ledgerspark.llm.execution import LookupTable, materialize
from ledgerspark.operators.frames import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_CRLF = "\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def convert_arc(
    records: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write ``read_arc`` records as WARC files in a new directory and return the corrupt records.

    ARC lacks most required WARC fields, so they are synthesised:

    - The id is a UUID derived from the archive path and offset, so it is stable across reruns.
    - The date is the ARC date in UTC, or the epoch if that date is invalid.
    - The type is ``warcinfo`` for a file description, ``response`` for an HTTP or DNS response,
      and ``resource`` for anything else.
    - The block and the payload get SHA-256 digests.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    one with the lowest ``precedence`` (by default the earliest) keeps its payload, and the others
    become ``revisit`` records that refer to it. Ties are broken by record id. Empty payloads get
    no special handling.
    """
    fields = _synthesise_fields()
    fields["order"] = fields["warc_date"] if precedence is None else precedence
    enriched = records.withColumns(fields).drop("original")
    original = F.struct("order", "record_id", "target_uri", "warc_date")
    can_deduplicate = (F.length("http_head") > 0) & (
        F.length("payload") >= min_revisit_bytes
    )
    index = materialize(
        enriched.select(
            "archive",
            "offset",
            "error",
            F.when(can_deduplicate, F.col("digest")).alias("digest"),
            original.alias("original"),
        )
    )
    by_digest = index.where("digest IS NOT NULL").groupBy("digest")
    originals = by_digest.agg(
        F.min("original").alias("original"), F.count("*").alias("copies")
    )
    originals_lookup = LookupTable(
        originals.where("copies > 1").drop("copies"),
        "digest",
        256 + F.octet_length("original.target_uri"),
    )
    joined = originals_lookup.join_to(enriched.where("error IS NULL"), "left")
    is_revisit = can_deduplicate & (F.col("original.record_id") != F.col("record_id"))
    write_records(
        joined, _serialize_record(is_revisit), 2 * _CRLF, output_dir, compress
    )
    return index.where("error IS NOT NULL").select("archive", "offset", "error")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path``, one row per record, keyed by ``archive`` and ``offset``.

    Each row has a ``headers`` map keyed by lowercase name, columns for the common headers, and the
    block split into ``http_head`` and ``payload``. ``error`` is set if the row represents a corrupt
    section of the file, or if the block does not match its declared SHA-256 digest.
    """
    get_header = F.col("headers").getItem
    declared_digest = get_header("warc-block-digest")
    digest_mismatch = declared_digest.rlike(f"^{_DIGEST_LABEL}[0-9a-f]{{64}}$") & (
        declared_digest != _digest(F.concat("http_head", "payload"))
    )
    return read_records(spark, path, parse_warc, _RECORD_SCHEMA).withColumns(
        {
            "record_id": get_header("warc-record-id"),
            "record_type": get_header("warc-type"),
            "target_uri": get_header("warc-target-uri"),
            "date": F.try_to_timestamp(get_header("warc-date")),
            "refers_to": get_header("warc-refers-to"),
            "error": F.coalesce(
                "error", F.when(digest_mismatch, "the block does not have its digest")
            ),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    Revisits use the referenced record, or null if it is missing. Other rows use their own values.
    """
    original = F.struct(*columns)
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"), original.alias("original")
    )
    resolved = lookup_join(
        records.where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "original", original
    )
    return non_revisits.unionByName(resolved)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Yield the records of one WARC file, resuming at the next version line after corrupt data."""
    resyncing = False
    while line := stream.readline():
        if line.isspace():
            continue
        record = {"offset": stream.tell() - len(line)}
        if not line.startswith(b"WARC/"):
            if not resyncing:
                yield record | {"error": "not the start of a record"}
            resyncing = True
            continue
        record["headers"] = headers = _read_headers(stream)
        length = headers.get("content-length", "")
        start = stream.tell()
        block = (
            stream.read(int(length))
            if length.isdecimal() and len(length) <= 10
            else None
        )
        resyncing = (
            block is None or len(block) < int(length) or bool(stream.readline().strip())
        )
        if resyncing:
            yield record | {"error": "the block does not have its declared length"}
            stream.seek(start)
        else:
            is_http = headers.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            yield record | {"http_head": head, "payload": payload}


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _digest(content: Column) -> Column:
    return F.concat(F.lit(_DIGEST_LABEL), F.sha2(content, 256))


def _uuid5(name: Column) -> Column:
    """Compute the name-based (version 5) UUID in the URL namespace (RFC 9562)."""
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    replacement = F.concat(F.lit("$1-$2-5$3-"), variant, F.lit("$4-$5"))
    return F.regexp_replace(
        hex_digest, F.lit("^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"), replacement
    )


def _synthesise_fields() -> dict[str, Column]:
    url = F.col("url")
    timestamp = F.to_timestamp_ntz(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss"))
    is_valid_date = F.try_to_timestamp(
        F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss")
    ).isNotNull()
    return {
        "record_id": F.format_string(
            "<urn:uuid:%s>", _uuid5(F.concat_ws("#", "archive", "offset"))
        ),
        "warc_date": F.when(
            is_valid_date, F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        ).otherwise("1970-01-01T00:00:00Z"),
        "record_type": F.when(url.startswith(FILE_DESCRIPTION), "warcinfo")
        .when((F.length("http_head") > 0) | url.startswith("dns:"), "response")
        .otherwise("resource"),
        "target_uri": F.replace(
            F.replace(url, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
        ),
        "digest": _digest(F.col("payload")),
    }


def _serialize_record(is_revisit: Column) -> Column:
    """Serialize a WARC record to bytes, excluding the two trailing CRLFs."""
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    is_capture = F.col("record_type") != "warcinfo"
    declared_type = F.when(
        F.col("content_type").rlike(r"^[ -~]+/[ -~]+\z"), F.col("content_type")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(is_capture, F.col("target_uri")),
        "WARC-IP-Address": F.when(is_capture, F.nullif("ip_address", F.lit("0.0.0.0"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.target_uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.warc_date")),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "WARC-Payload-Digest": F.when(is_capture, F.col("digest")),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": F.when(
            F.length("http_head") > 0, "application/http; msgtype=response"
        ).otherwise(F.nvl(declared_type, F.lit("application/octet-stream"))),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())
    head = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(head.cast("binary"), block)
