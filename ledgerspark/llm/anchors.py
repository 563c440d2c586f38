"""Anchors (minimizers): keys shared by identical text windows and by most adjacent windows.

A window's anchor is the minimum hash of its fixed-length substrings. Consecutive windows with the
same anchor are represented by a single run, so a corpus has far fewer runs than bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerspark.llm.arrays import (
    GOLDEN_RATIO_64,
    WORD_BYTES,
    Uint64Reader,
    RaggedArray,
    differs_from_previous,
    concat_ranges,
    mix64,
)

# Only periodic text has longer runs. Splitting them keeps the run count proportional to the work.
MAX_RUN_WINDOWS = 128
_BLOCK_BYTES = 2**15


class Runs(NamedTuple):
    """Parallel arrays of each run's text index, offset in that text, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_length(window: int) -> int:
    """Return about a third of the window: long enough to be rare, short enough for long runs."""
    return WORD_BYTES << max(1, window // (3 * WORD_BYTES)).bit_length() - 1


def mean_run_windows(window: int) -> float:
    """Return the expected number of windows per run for typical text."""
    return (window - anchor_length(window) + 2) / 2


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position. ``length`` must be at least eight."""
    hashes = Uint64Reader(data).at_each_byte[:-WORD_BYTES] * GOLDEN_RATIO_64
    span = WORD_BYTES
    while span < length:
        step = min(span, length - span)
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        span += step
    return hashes


def find_runs(texts: RaggedArray, window: int) -> Runs:
    """Return runs that cover every ``window``-byte substring of each text exactly once.

    If a window occurs twice, its anchor appears in at least two runs.
    """
    boundaries, anchors = _find_run_starts(texts.values, window)
    starts = np.sort(np.concatenate([boundaries, texts.offsets[:-1]]))
    text_idx = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
    stops = np.append(starts[1:], len(texts.values))
    num_windows = np.maximum(
        np.minimum(stops, texts.offsets[text_idx + 1] - window + 1) - starts, 0
    )

    num_chunks = -(-num_windows // MAX_RUN_WINDOWS)
    run_idx = np.repeat(np.arange(len(starts)), num_chunks)
    chunk_offsets = concat_ranges(0, num_chunks) * MAX_RUN_WINDOWS
    return Runs(
        text=text_idx[run_idx],
        start=starts[run_idx] + chunk_offsets - texts.offsets[text_idx[run_idx]],
        windows=np.minimum(num_windows[run_idx] - chunk_offsets, MAX_RUN_WINDOWS),
        anchor=mix64(
            anchors[np.searchsorted(boundaries, starts[run_idx], "right") - 1]
        ).view(np.int64),
    )


def _find_run_starts(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a run must start, and their anchors."""
    length = anchor_length(window)
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = hash_substrings(
            data[start : start + _BLOCK_BYTES + window - 1], length
        )
        min_hashes, span = hashes, 1
        while step := min(span, window - length + 1 - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        anchor_changed = differs_from_previous(min_hashes)
        # If the anchor leaves the window but the minimum is unchanged, the text may repeat within
        # the run. Splitting the run once there is enough to detect the anchor as a duplicate.
        anchor_evicted = np.append(
            False, hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        candidates = np.flatnonzero(anchor_changed | anchor_evicted)
        boundaries = candidates[
            anchor_changed[candidates] | np.roll(anchor_changed[candidates], 1)
        ]
        positions.append(start + boundaries)
        anchors.append(min_hashes[boundaries])
    return np.concatenate(positions), np.concatenate(anchors)
