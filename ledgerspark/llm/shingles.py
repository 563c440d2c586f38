"""Sets of word and character shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.arrays import (
    GOLDEN_RATIO_64,
    WORD_BYTES,
    Uint64Reader,
    RaggedArray,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def word_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    words = _hash_words(texts)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(words.values) + width * (len(counts) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = mix64(_rolling_hash(padded, width)[concat_ranges(starts, counts)])
    return distinct(RaggedArray.of_lengths(hashes, counts))


def character_shingles(
    lines: pa.Array, width: int, dtype: type = np.uint64
) -> RaggedArray:
    """Hash each line's ``width``-character shingles. Shorter lines produce a single shingle."""
    code_points = RaggedArray.of_code_points(pc.utf8_rpad(lines, width, "\n"))
    is_valid_start = np.ones(len(code_points.values), bool)
    for step in range(1, width):
        is_valid_start[code_points.offsets[1:] - step] = False
    hashes = _rolling_hash(code_points.values.astype(dtype, copy=False), width)
    return RaggedArray.of_lengths(
        hashes[is_valid_start[: len(hashes)]], code_points.lengths - width + 1
    )


def distinct(sequences: RaggedArray) -> RaggedArray:
    """Sort each sequence in place and return the deduplicated sequences."""
    for sequence in sequences.split():
        sequence.sort()
    is_first = differs_from_previous(sequences.values)
    is_first[sequences.offsets[:-1][sequences.lengths > 0]] = True
    return sequences.where(is_first)


def _rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a multilinear hash of each sliding window of ``width`` values."""
    factors = (
        mix64(np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    ).astype(values.dtype)
    hashes = np.zeros(max(0, len(values) - width + 1), values.dtype)
    for step, factor in enumerate(factors):
        hashes += values[step : step + len(hashes)] * factor
    return hashes


def _hash_words(texts: pa.Array) -> RaggedArray:
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = RaggedArray.of_bytes(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    chunk_counts = (stops - starts + WORD_BYTES - 1) // WORD_BYTES
    chunk_offsets = concat_ranges(0, chunk_counts) * WORD_BYTES
    remaining_bytes = np.repeat(stops - starts, chunk_counts) - chunk_offsets
    chunks = Uint64Reader(data).read(
        np.repeat(starts, chunk_counts) + chunk_offsets, remaining_bytes
    )
    hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
    return RaggedArray(
        np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1]),
        np.searchsorted(starts, offsets),
    )
