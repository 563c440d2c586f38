"""Pack tokenized documents into training sequences of bounded length, with little padding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_size,
)
from ledgerspark.llm.corpus import deduplicate_by_id, select_texts
from ledgerspark.llm.differencing import pack_into_windows
from ledgerspark.llm.tokenizing import BATCH_BYTES, TextEncoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` library file. ``end_id`` is appended to each
    document's token ids, so a null or empty text yields only that id. A document that fits in one
    sequence is not split. A longer one fills dedicated sequences, and its remainder is packed with
    the short documents by multiway differencing. Packing is partition-local, so no text is shuffled.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, its
    ``ids`` as little-endian uint32 values, ``doc_tokens``, its ``sequence_id`` and its ``offset``
    in that sequence. Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one id, not {capacity}")
    definition = Path(tokenizer_path).read_text("utf-8")
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    # Sort for determinism, so that a retried task produces the same sequences.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(
            _pack_partition, definition=definition, end_id=end_id, capacity=capacity
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``capacity``, with ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    next_sequence_id = TaskContext.get().partitionId() << 32
    for batch in (
        b[chunk]
        for b in batches
        for chunk in slice_by_text_size(b["text"], BATCH_BYTES)
    ):
        encoder = encoder or TextEncoder(definition)
        encoded = encoder.encode(batch["text"])
        token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        doc_lengths = encoded.lengths + 1

        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
        sequence_idx, offsets = _place(lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "ids": RaggedArray.of_lengths(
                    token_ids.astype("<i4", copy=False), lengths
                ).to_binaries(),
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": next_sequence_id + sequence_idx,
                "offset": offsets,
            }
        )
        next_sequence_id += int(sequence_idx.max()) + 1


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset in that sequence."""
    is_full = lengths == capacity
    sequence_idx = np.cumsum(is_full) - 1
    sequence_idx[~is_full] = is_full.sum() + pack_into_windows(
        lengths[~is_full], capacity
    )
    order = np.argsort(sequence_idx, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[np.searchsorted(sequence_idx[order], sequence_idx[order])]
    )
    return sequence_idx, offsets
