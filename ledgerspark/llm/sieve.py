"""Find the few records with duplicate keys in a large dataset, using one compact shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    differs_from_previous,
    concat_ranges,
    runs,
    slice_by_text_size,
)
from ledgerspark.llm.execution import bucket_count, column

BUCKET_RECORDS = 2**18
_EMIT_BYTES = 2**17
KEY_ID_DTYPE = np.dtype([("key", "<i8"), ("id", "<i8")])

RecordEmitter = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]


def find_duplicate_keys(
    df: DataFrame, emit: RecordEmitter, layout: np.dtype, expected: float
) -> DataFrame:
    """Return records that share a key with a different record. Identical records may be merged.

    ``df`` must have an id as its first column and a ``text`` column. ``emit`` converts a batch into
    one array per field of ``layout``, where ``key`` is a 64-bit hash. ``expected`` is the estimated
    record count and determines the number of buckets.

    Records are packed into binary blocks for the shuffle. Each batch sends only two records per
    key to that key's bucket, which is enough to confirm a duplicate. The rest are known duplicates
    and are spread across all buckets, so even a hot key in a third of the rows causes no skew.
    """
    buckets = bucket_count(df, expected, BUCKET_RECORDS)
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(layout[name])) for name in layout.names]
    )
    # A retried task must partition records identically, so batching and sorting are deterministic.
    blocks = df.sortWithinPartitions(df.columns[0]).mapInArrow(
        partial(_partition_records, emit=emit, layout=layout, buckets=buckets),
        "bucket long, proven boolean, records binary",
    )
    return blocks.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_duplicates(bucket, layout),
        from_arrow_schema(schema),
    )


def _deduplicate_adjacent(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop adjacent duplicates and return the remaining records and their key run lengths."""
    is_distinct = differs_from_previous(
        *(records[name] for name in records.dtype.names)
    )
    records = records if is_distinct.all() else records.compress(is_distinct)
    return records, runs(differs_from_previous(records["key"]))[1]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash keys so the high bits are evenly distributed, even for keys in a narrow range."""
    return keys.view(np.uint64) * GOLDEN_RATIO_64


def _grouping_order(keys: np.ndarray) -> np.ndarray:
    """Return a deterministic order that groups equal keys, several times faster than a stable sort.

    Indices are packed into the low bits of the hashes before sorting. Keys whose hashes match in
    all other bits may interleave, which only shortens their runs.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = _hash_keys(keys) & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def _partition_records(
    batches: Iterator[pa.RecordBatch],
    emit: RecordEmitter,
    layout: np.dtype,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        emitted = (
            emit(batch[part]) for part in slice_by_text_size(batch["text"], _EMIT_BYTES)
        )
        records = np.asarray(
            np.rec.fromarrays(list(map(np.concatenate, zip(*emitted))), layout)
        )
        records, counts = _deduplicate_adjacent(
            records.take(_grouping_order(records["key"]))
        )
        rank = concat_ranges(0, counts)
        is_confirmed = rank >= 2
        key_buckets = (
            (_hash_keys(records["key"]) >> 32) * np.uint64(buckets) >> 32
        ).view(np.int64)
        yield _pack_blocks(
            records.compress(~is_confirmed), key_buckets[~is_confirmed], proven=False
        )
        salted_buckets = (key_buckets[is_confirmed] + rank[is_confirmed]) % buckets
        order = np.argsort(salted_buckets)
        yield _pack_blocks(
            records.compress(is_confirmed).take(order),
            salted_buckets[order],
            proven=True,
        )


def _pack_blocks(
    records: np.ndarray, buckets: np.ndarray, proven: bool
) -> pa.RecordBatch:
    """Pack each run of records with the same bucket into one binary block."""
    starts, lengths = runs(differs_from_previous(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "proven": np.full(len(starts), proven),
            "records": RaggedArray.of_lengths(records, lengths).to_binaries(),
        }
    )


def _find_bucket_duplicates(blocks: pa.Table, layout: np.dtype) -> pa.Table:
    def unpack_records(mask: np.ndarray) -> np.ndarray:
        return RaggedArray.of_bytes(column(blocks.filter(mask), "records")).values.view(
            layout
        )

    is_confirmed = blocks["proven"].to_numpy()
    candidates = unpack_records(~is_confirmed)
    candidates, counts = _deduplicate_adjacent(
        candidates.take(np.argsort(candidates["key"]))
    )
    new_duplicates = candidates.compress(np.repeat(counts > 1, counts))
    duplicates = np.concatenate([unpack_records(is_confirmed), new_duplicates])
    return pa.table(
        {name: np.ascontiguousarray(duplicates[name]) for name in layout.names}
    )
