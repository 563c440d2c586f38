"""Exact substring deduplication using a distributed suffix array.

A byte is removed if it lies in a window (a fixed-length substring) that also occurs earlier in the
corpus. Identical windows are adjacent in the suffix array and share the same anchor (see
``anchors``). The array can therefore be built separately per anchor, skipping anchors that occur
only once:

1. ``find_duplicate_keys`` finds the runs of windows with a duplicate anchor.
2. Anchors that first occur near each other are co-located in one task, so a passage is shuffled as
   a single segment. Anchors too frequent for one task are salted.
3. Each task sorts its suffixes (see ``deep_shallow``) and marks every occurrence after the first.
4. For salted anchors, windows that were the first occurrence within their task are repartitioned
   by their full content and sorted again.

Hashes only determine which suffixes are compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.anchors import find_runs, mean_run_windows, hash_substrings
from ledgerspark.llm.arrays import (
    WORD_BYTES,
    RaggedArray,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    runs,
    slice_by_weight,
)
from ledgerspark.llm.corpus import (
    attach_edits,
    apply_text_edits,
    let,
    deduplicate_by_id,
    select_texts,
)
from ledgerspark.llm.deep_shallow import SuffixSorter
from ledgerspark.llm.execution import (
    bucket_count,
    hash_bucket,
    column,
    materialize,
    total,
)
from ledgerspark.llm.sieve import find_duplicate_keys
from ledgerspark.operators.frames import lookup_join

MAX_ANCHOR_RUNS = 2**14
_BUCKET_BYTES = 2**21
_SORT_WINDOWS = 2**18
_RUN_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i2")]
)
_SEGMENT_SCHEMA = "home long, salted boolean, doc_id long, start long, bytes binary"
# A confirmed duplicate span if ``bytes`` is null, otherwise a candidate for the second pass.
_MATCH_SCHEMA = "doc_id long, start long, stop long, bytes binary"


def find_duplicate_spans(
    docs: DataFrame, window: int = 100, max_anchor_runs: int = MAX_ANCHOR_RUNS
) -> DataFrame:
    """Return the maximal byte ranges (``doc_id``, ``start``, ``stop``) that duplicate earlier text.

    Texts are read as UTF-8 bytes. A byte is a duplicate if it lies in a ``window``-byte substring
    that also occurs in a document with a smaller id, or earlier in the same document. Substrings
    may overlap but never span documents. Null text is treated as empty. ``max_anchor_runs`` limits
    the occurrences of one anchor per task and does not affect the result.
    """
    if window < WORD_BYTES:
        raise ValueError(f"a window has at least {WORD_BYTES} bytes, not {window}")
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    num_bytes = total(texts, F.length("text"))
    emit = partial(_emit_document_runs, window=window)
    candidate_runs = materialize(
        find_duplicate_keys(
            texts, emit, _RUN_DTYPE, num_bytes / mean_run_windows(window)
        )
    )
    segments = _build_segments(
        texts,
        num_bytes,
        _assign_partition_keys(candidate_runs, max_anchor_runs),
        window,
    )
    matches = _find_segment_duplicates(
        segments, 2 * total(candidate_runs, "windows"), window
    )

    unresolved_df = matches.where("bytes IS NOT NULL")
    spans = matches.where("bytes IS NULL")
    if num_windows := total(unresolved_df, F.length("bytes") - window + 1):
        spans = spans.unionByName(
            _find_segment_duplicates(
                _explode_windows(unresolved_df, window), num_windows * window, window
            )
        )
    return _merge_spans(spans)


def remove_duplicate_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Return each document's ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``).

    Spans from ``find_duplicate_spans`` are removed byte-exactly and may split a UTF-8 character.
    """
    texts = select_texts(deduplicate_by_id(docs))
    joined_df = attach_edits(texts, _collect_spans_by_document(texts, window), "spans")
    spans = F.coalesce("spans", F.array())
    return joined_df.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        let(
            F.col("text").cast("binary"), lambda data: _remove_spans(data, spans)
        ).alias("kept"),
    )


def drop_duplicate_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each document's text.

    Characters only partly covered by a span are preserved. No documents are dropped: fully
    duplicated text becomes empty, and null text stays null.
    """

    def remove_passages(text: Column, spans: Column) -> Column:
        remaining = let(
            text.cast("binary"),
            lambda data: _remove_spans(data, _align_to_char_boundaries(data, spans)),
        )
        return remaining.cast("string")

    docs = deduplicate_by_id(docs)
    return apply_text_edits(
        docs, _collect_spans_by_document(docs, window), remove_passages
    )


def _emit_document_runs(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    anchor_runs = find_runs(RaggedArray.of_bytes(batch["text"]), window)
    return (
        anchor_runs.anchor,
        batch["doc_id"].to_numpy()[anchor_runs.text],
        anchor_runs.start,
        anchor_runs.windows,
    )


def _assign_partition_keys(
    candidate_runs: DataFrame, max_anchor_runs: int
) -> DataFrame:
    """Assign each anchor's runs one partition key (``home``), or several if they are ``salted``.

    Anchors that first occur in the same byte range of a document share a partition key. The range
    shrinks as anchor frequency grows: from 64 KB for up to 16 occurrences down to 256 bytes.
    """
    position = F.shiftleft("doc_id", 24).bitwiseOR(F.shiftright("start", 8))
    anchors = candidate_runs.groupBy("key").agg(
        F.min(position).alias("place"), F.count("*").alias("runs")
    )
    tier = F.ceil(F.log2("runs") / 4).cast("int")
    range_id = F.call_function(
        "shiftright", F.col("place"), F.greatest(12 - 4 * tier, F.lit(0))
    )
    num_salts = F.greatest(
        F.pow(2, F.ceil(F.log2(F.col("runs") / max_anchor_runs))).cast("long"), F.lit(1)
    )
    partition_keys = anchors.select(
        "key", F.xxhash64(range_id, tier).alias("home"), num_salts.alias("salts")
    )
    salt = F.pmod(F.xxhash64("doc_id", F.shiftright("start", 12)), F.col("salts"))
    return lookup_join(candidate_runs, partition_keys, ["key"], "inner").select(
        F.xxhash64("home", salt).alias("home"),
        (F.col("salts") > 1).alias("salted"),
        "doc_id",
        "start",
        "windows",
    )


def _build_segments(
    texts: DataFrame, num_bytes: int, keyed_runs: DataFrame, window: int
) -> DataFrame:
    """Merge consecutive runs with the same partition key into segments and extract their bytes."""
    bucket = hash_bucket("doc_id", bucket_count(texts, num_bytes, 2 * _BUCKET_BYTES))
    grouped_runs, grouped_texts = (
        df.withColumn("bucket", bucket).groupBy("bucket") for df in (keyed_runs, texts)
    )
    return grouped_runs.cogroup(grouped_texts).applyInArrow(
        lambda run_table, text_table: _extract_segments(run_table, text_table, window),
        _SEGMENT_SCHEMA,
    )


def _extract_segments(keyed_runs: pa.Table, texts: pa.Table, window: int) -> pa.Table:
    sorted_runs = keyed_runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    partition_key, salted, doc_id, start, windows = (
        sorted_runs[name].to_numpy()
        for name in ("home", "salted", "doc_id", "start", "windows")
    )
    start = start.astype(np.int64)
    gaps = start - lengths_to_offsets(windows)[:-1]
    first, count = runs(differs_from_previous(partition_key, salted, doc_id, gaps))
    stop = (start + windows)[first + count - 1] + window - 1
    text_by_id = dict(zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()))
    spans = zip(doc_id[first].tolist(), start[first].tolist(), stop.tolist())
    contents = pa.array(
        [text_by_id[doc][begin:end] for doc, begin, end in spans], pa.binary()
    )
    metadata = {
        "home": partition_key,
        "salted": salted,
        "doc_id": doc_id,
        "start": start,
    }
    return pa.table(
        {name: values[first] for name, values in metadata.items()} | {"bytes": contents}
    )


def _explode_windows(spans: DataFrame, window: int) -> DataFrame:
    """Explode spans into one segment per window, using the content hash as the partition key."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("bytes") - window)).alias(
        "offset"
    )
    content = F.substring("bytes", F.col("offset") + 1, window)
    return spans.select("*", offsets).select(
        F.xxhash64(content).alias("home"),
        F.lit(False).alias("salted"),
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        content.alias("bytes"),
    )


def _find_segment_duplicates(
    segments: DataFrame, num_bytes: int, window: int
) -> DataFrame:
    """Bucket segments by partition key and find duplicates. ``num_bytes`` estimates total size."""
    bucket = hash_bucket("home", bucket_count(segments, num_bytes, _BUCKET_BYTES))
    buckets = segments.withColumn("bucket", bucket).drop("home").groupBy("bucket")
    return materialize(
        buckets.applyInArrow(
            lambda table: _find_duplicates_in_bucket(table, window), _MATCH_SCHEMA
        )
    )


def _find_duplicates_in_bucket(segments: pa.Table, window: int) -> pa.Table:
    # Sort so that window order in the buffer matches corpus order.
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    buffer = RaggedArray.of_bytes(column(segments, "bytes"))
    is_duplicate = _mark_duplicate_windows(buffer, window)
    needs_recheck = np.zeros_like(is_duplicate)
    salted = segments["salted"].to_numpy()
    needs_recheck[
        concat_ranges(buffer.offsets[:-1][salted], buffer.lengths[salted] - window + 1)
    ] = True

    def build_spans(start_mask: np.ndarray, with_bytes: bool) -> pa.Table:
        begin, end = np.flatnonzero(np.diff(start_mask, prepend=False)).reshape(-1, 2).T
        segment_idx = np.searchsorted(buffer.offsets, begin, "right") - 1
        length = end - begin + window - 1
        start = (
            segments["start"].to_numpy()[segment_idx]
            + begin
            - buffer.offsets[segment_idx]
        )
        content = pa.nulls(len(begin), pa.binary())
        if with_bytes:
            content = RaggedArray.of_lengths(
                buffer.values[concat_ranges(begin, length)], length
            ).to_binaries()
        doc_id = segments["doc_id"].to_numpy()[segment_idx]
        return pa.table(
            {"doc_id": doc_id, "start": start, "stop": start + length, "bytes": content}
        )

    return pa.concat_tables(
        [
            build_spans(is_duplicate, False),
            build_spans(needs_recheck & ~is_duplicate, True),
        ]
    )


def _mark_duplicate_windows(buffer: RaggedArray, window: int) -> np.ndarray:
    """Return a mask of the start positions of windows that also occur earlier in the buffer.

    Suffixes at run starts are sorted first, up to the run length, which detects fully duplicated
    runs in one step. Only the remaining runs need a per-window suffix sort.
    """
    anchor_runs = find_runs(buffer, window)
    sorter = SuffixSorter(buffer.values)
    starts = buffer.offsets[anchor_runs.text] + anchor_runs.start
    is_duplicate_run = _mark_later_duplicates(
        sorter, starts, anchor_runs.windows + window - 1
    )
    is_duplicate = np.zeros(len(buffer.values), bool)
    is_duplicate[
        concat_ranges(starts[is_duplicate_run], anchor_runs.windows[is_duplicate_run])
    ] = True

    remaining = np.flatnonzero(~is_duplicate_run)
    remaining = remaining[np.argsort(anchor_runs.anchor[remaining])]
    bounds = lengths_to_offsets(
        runs(differs_from_previous(anchor_runs.anchor[remaining]))[1]
    )
    window_counts = np.diff(lengths_to_offsets(anchor_runs.windows[remaining])[bounds])
    hashes = hash_substrings(buffer.values, window)
    for anchor_slice in slice_by_weight(window_counts, _SORT_WINDOWS):
        run_indices = remaining[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        positions = concat_ranges(starts[run_indices], anchor_runs.windows[run_indices])
        positions = positions[_find_duplicate_hashes(hashes[positions])]
        is_duplicate[positions] = _mark_later_duplicates(
            sorter, positions, np.full(len(positions), window)
        )
    return is_duplicate


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of non-unique hashes. A window with a unique hash has no duplicates."""
    order = np.argsort(hashes)
    counts = runs(differs_from_previous(hashes[order]))[1]
    return order[np.repeat(counts > 1, counts)]


def _mark_later_duplicates(
    sorter: SuffixSorter, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the substrings that duplicate one with a smaller start offset."""
    order, is_new = sorter.sort(starts, lengths)
    group_starts, counts = runs(is_new)
    is_duplicate = np.empty(len(starts), bool)
    is_duplicate[order] = starts[order] > np.repeat(
        np.minimum.reduceat(starts[order], group_starts), counts
    )
    return is_duplicate


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    marked_df = spans.select("doc_id", "start", "stop", group_start.alias("opens"))
    filled_df = marked_df.select(
        "doc_id", F.max("opens").over(window_spec).alias("start"), "stop"
    )
    return filled_df.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"))


def _collect_spans_by_document(docs: DataFrame, window: int) -> DataFrame:
    spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return (
        find_duplicate_spans(docs, window).groupBy("doc_id").agg(spans.alias("edits"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.length(data).cast("long"))

    def slice_bytes(start: Column, stop: Column) -> Column:
        return F.substring(
            data, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string")

    return F.array_join(F.zip_with(starts, stops, slice_bytes), "").cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink each span so that both ends fall on UTF-8 character boundaries."""

    def align(position: Column, step: int) -> Column:
        aligned = position + 3 * step
        for distance in (2, 1, 0):
            byte = F.substring(data, (position + distance * step + 1).cast("int"), 1)
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            aligned = F.when(is_continuation, aligned).otherwise(
                position + distance * step
            )
        return aligned

    return F.transform(
        spans,
        lambda span: F.struct(
            align(span["start"], 1).alias("start"),
            align(span["stop"], -1).alias("stop"),
        ),
    )
