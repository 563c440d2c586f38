"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score, using Viterbi search over the
matches from a double-array trie. Out-of-vocabulary characters use byte fallback.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum, auto
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.arrays import (
    RaggedArray,
    concat_ranges,
    slice_by_weight,
    slice_by_text_size,
)
from ledgerspark.llm.double_array import DoubleArrayTrie, Matches
from ledgerspark.llm.execution import use_small_batches
from ledgerspark.llm.tokenizing import BATCH_BYTES, CachedWordEncoder

# SentencePiece conventions: the space marker in pieces, the decoded text for an unknown id, and
# the penalty for an out-of-vocabulary character relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0

_FALLBACK = -1
_LATTICE_BYTES = 2**17
_DECODE_IDS = 2**20


class PieceType(Enum):
    """The type of a vocabulary piece."""

    TEXT = auto()
    BYTE = auto()
    UNKNOWN = auto()
    CONTROL = auto()


class Piece(NamedTuple):
    """A vocabulary entry whose index is its id. Byte pieces have names like ``<0x0A>``."""

    name: str
    score: float = 0.0
    kind: PieceType = PieceType.TEXT

    @property
    def surface(self) -> bytes:
        """The bytes that the piece decodes to."""
        if self.kind is PieceType.TEXT:
            return self.name.replace(SPACE_MARKER, " ").encode()
        if self.kind is PieceType.BYTE:
            return bytes.fromhex(self.name[3:-1])
        return UNKNOWN_SURFACE.encode() if self.kind is PieceType.UNKNOWN else b""


class UnigramModel:
    """Losslessly encodes and decodes arrays of texts.

    Texts are not normalized, and a literal space marker in the input is encoded as bytes.
    With ``dummy_prefix``, a space is prepended so the first word is tokenized like the rest.
    """

    def __init__(self, pieces: Sequence[Piece], dummy_prefix: bool = True) -> None:
        def get_ids_by_surface(kind: PieceType) -> dict[bytes, int]:
            return {
                piece.surface: id
                for id, piece in enumerate(pieces)
                if piece.kind is kind
            }

        byte_ids = get_ids_by_surface(PieceType.BYTE)
        if len(byte_ids) < 256:
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        self._byte_ids = np.array([id for _, id in sorted(byte_ids.items())], np.int32)
        surfaces = get_ids_by_surface(PieceType.TEXT)
        self._trie = DoubleArrayTrie(surfaces)
        self._pieces_span_words = any(
            b" " in surface.lstrip(b" ") for surface in surfaces
        )
        scores = [piece.score for piece in pieces]
        self._scores = np.array([*scores, min(scores) - FALLBACK_PENALTY])
        self._surfaces = pa.array(
            [*(piece.surface for piece in pieces), UNKNOWN_SURFACE.encode()]
        )
        self._prefix = " " if dummy_prefix else ""
        self._memo = CachedWordEncoder()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids. Empty texts give empty lists and nulls are preserved."""
        chunks = [
            self._encode(texts[batch]).to_lists()
            for batch in slice_by_text_size(texts, BATCH_BYTES)
        ]
        ids = pa.concat_arrays(chunks or [pa.array([], pa.list_(pa.int32()))])
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, preserving null lists.

        Null and out-of-vocabulary ids decode to ``UNKNOWN_SURFACE``, and invalid UTF-8 bytes to
        the replacement character.
        """
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        unk_id = len(self._surfaces) - 1
        for batch in slice_by_weight(lengths, _DECODE_IDS):
            ids = pc.list_flatten(id_lists[batch]).fill_null(-1).to_numpy()
            surfaces = self._surfaces.take(
                np.where((ids < 0) | (ids > unk_id), unk_id, ids)
            )
            data, offsets = RaggedArray.of_bytes(surfaces)
            joined = RaggedArray(
                data, offsets[np.append(0, lengths[batch].cumsum())]
            ).split()
            texts += (
                str(text, "utf-8", "replace").removeprefix(self._prefix)
                for text in joined
            )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode(self, texts: pa.Array) -> RaggedArray:
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data = RaggedArray.of_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        split_mask = (data.values == ord(" ")) & (not self._pieces_span_words)
        split_mask[1:] &= data.values[:-1] != ord(" ")
        return self._memo.encode(data, split_mask, self._encode_words)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        chunks = (
            RaggedArray.of_bytes(words[batch])
            for batch in slice_by_text_size(words, _LATTICE_BYTES)
        )
        ids = [self._segment(chunk).to_lists() for chunk in chunks]
        return RaggedArray.of_lists(pa.chunked_array(ids, pa.list_(pa.int32())))

    def _segment(self, words: RaggedArray) -> RaggedArray:
        """Return the piece ids of each word's highest-scoring segmentation."""
        edges = self._lattice(words)
        path = _viterbi(edges, self._scores[edges.value], len(words.values))
        starts, stops, pieces = (values[path] for values in edges)
        widths = np.where(pieces == _FALLBACK, stops - starts, 1)
        positions = concat_ranges(starts, widths)
        ids = np.repeat(pieces, widths)
        ids = np.where(ids == _FALLBACK, self._byte_ids[words.values[positions]], ids)
        return RaggedArray(ids, np.searchsorted(positions, words.offsets))

    def _lattice(self, words: RaggedArray) -> Matches:
        """Find piece matches within words, plus fallback edges for out-of-vocabulary characters."""
        starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        stops = np.append(starts[1:], len(words.values))
        word_ends = np.repeat(words.offsets[1:], words.lengths)[starts]
        matches = self._trie.prefixes(words.values, starts, word_ends)
        min_stops = np.full(len(words.values), len(words.values) + 1)
        np.minimum.at(min_stops, matches.start, matches.stop)
        is_oov = min_stops[starts] != stops
        fallbacks = (
            starts[is_oov],
            stops[is_oov],
            np.full(is_oov.sum(), _FALLBACK, np.int32),
        )
        return Matches(*map(np.concatenate, zip(matches, fallbacks)))


def _viterbi(edges: Matches, scores: np.ndarray, size: int) -> np.ndarray:
    """Return the edge indices of the best path from 0 to ``size``. Ties go to the longer last edge.

    Every path passes through the positions that no edge spans. The segments between these
    boundaries are independent, so they are processed together, one offset at a time.
    """
    start_counts = np.bincount(edges.start + 1, minlength=size + 1)
    is_boundary = (
        np.cumsum(start_counts - np.bincount(edges.stop, minlength=size + 1)) == 0
    )
    segment_start = np.maximum.accumulate(np.arange(size + 1) * is_boundary)
    steps = edges.start - segment_start[edges.start]
    by_step = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for step, out_edges in enumerate(
        RaggedArray.of_lengths(by_step, np.bincount(steps)).split()
    ):
        path_scores = scores[out_edges] + (
            best_scores[edges.start[out_edges]] if step else 0
        )
        stops = edges.stop[out_edges]
        is_better = path_scores > best_scores[stops]
        improved = stops[is_better]
        best_scores[improved], backpointers[improved] = (
            path_scores[is_better],
            out_edges[is_better],
        )

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        on_path[positions] = True
        positions = edges.start[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def read_pieces(model_file: str | Path) -> list[Piece]:
    """Read the vocabulary from a SentencePiece model file, with log probabilities as scores.

    Unigram models already store log probabilities. BPE models store only integer ranks, which are
    converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(id) for id in ids])
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())

    def get_piece_type(id: int) -> PieceType:
        if model.is_control(id) or model.is_unused(id):
            return PieceType.CONTROL
        if model.is_unknown(id):
            return PieceType.UNKNOWN
        return PieceType.BYTE if model.is_byte(id) else PieceType.TEXT

    return [
        Piece(model.id_to_piece(id), float(scores[id]), get_piece_type(id))
        for id in ids
    ]


def encode(text: Column | str, model: UnigramModel) -> Column:
    """Encode a text column as arrays of piece ids (see ``UnigramModel.encode``)."""

    @F.arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    use_small_batches(SparkSession.active())
    return encode_pieces(F.make_valid_utf8(text))


def decode(ids: Column | str, model: UnigramModel) -> Column:
    """Decode a column of piece id arrays to text (see ``UnigramModel.decode``)."""

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return decode_pieces(ids)
