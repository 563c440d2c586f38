"""Read and write web archives as whole files on any file system supported by Spark."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 2**22

Parser = Callable[[io.BufferedIOBase], Iterator[dict]]


def read_records(
    spark: SparkSession, path: str, parser: Parser, fields: pa.Schema
) -> DataFrame:
    """Parse each file into records with ``parser``, adding the file path as ``archive``.

    Files may be uncompressed, gzipped as a whole or gzipped per record. A task loads the raw file
    into memory and decompresses it incrementally, so no file may exceed 2 GB on disk. Corrupt
    input produces a row with ``error`` set.
    """
    schema = pa.schema([("archive", pa.string()), *fields, ("error", pa.string())])

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for record in _parse_archive(content.as_py(), parser):
                records.append(record | {"archive": file_path.as_py()})
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_files, from_arrow_schema(schema))


def write_records(
    df: DataFrame, record: Column, terminator: str, output_dir: str, compress: bool
) -> None:
    """Write each row's ``record`` bytes followed by ``terminator``, one file per task.

    The text writer passes bytes through unchanged and only commits output from successful tasks.
    ``output_dir`` must not already exist.
    """
    options = {"lineSep": terminator, "zlib.compress.level": "BEST_SPEED"}
    writer = df.select(record.cast("string")).write.options(**options)
    writer.text(output_dir, compression="gzip" if compress else "none")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the blank line) and payload.

    Non-HTTP data is returned as the payload, with empty headers.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _parse_archive(content: bytes, parser: Parser) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content[:2] == _GZIP_MAGIC else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"damaged compression: {exc}"}
