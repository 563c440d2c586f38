"""Tests for the trie and Viterbi search against naive references, and for lossless encoding."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm import unigram
from ledgerspark.llm.double_array import DoubleArrayTrie
from ledgerspark.llm.queries import SENTENCEPIECE_MODEL
from ledgerspark.llm.tokenizing import resolve_tokenizer_path
from ledgerspark.llm.unigram import PieceType, Piece, UnigramModel
from tests.helpers import evaluate_expression
from tests.llm import corpora

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=PieceType.BYTE) for byte in range(256)]
SHORT_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=9).map(
    bytes
)


@pytest.fixture(scope="module")
def pieces():
    return unigram.read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def model(pieces):
    return UnigramModel(pieces)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    parts = [
        "the",
        "inter",
        "national",
        "ización",
        " ",
        " ",
        "   ",
        "\n",
        "日本",
        "𝔘",
        "2024",
        ".",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 15))) for _ in range(400)]


@settings(deadline=None, database=None)
@given(st.lists(SHORT_BYTES, unique=True), SHORT_BYTES)
def test_trie_finds_every_key_at_every_position(keys, data):
    trie = DoubleArrayTrie({key: n for n, key in enumerate(keys)})
    starts = np.arange(len(data))
    matches = trie.prefixes(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), n)
        for n, key in enumerate(keys)
        for start in starts
        if data.startswith(key, start)
    )


def test_encode_prefers_viterbi_path_over_longest_match_and_falls_back_to_bytes():
    scores = {
        "▁": -1,
        "a": -5,
        "b": -5,
        "c": -5,
        "▁ab": -4,
        "▁a": -2,
        "bc": -2,
        "c▁c": -1,
    }
    vocabulary = [*(Piece(*entry) for entry in scores.items()), *BYTE_PIECES]
    encoded = (
        UnigramModel(vocabulary).encode(pa.array(["abc é", "c c", ""])).to_pylist()
    )
    assert [[vocabulary[id].name for id in ids] for ids in encoded] == [
        ["▁a", "bc", "▁", "<0xC3>", "<0xA9>"],
        ["▁", "c▁c"],
        [],
    ]


def test_encode_returns_highest_scoring_segmentation(pieces, model, texts):
    scores = {
        piece.name: piece.score for piece in pieces if piece.kind is PieceType.TEXT
    }
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        escaped, best = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(escaped) + 1):
            starts = (i for i in range(end) if escaped[i:end] in scores)
            best.append(
                max(
                    (best[i] + scores[escaped[i:end]] for i in starts), default=best[-1]
                )
            )
        assert sum(scores.get(pieces[id].name, 0) for id in ids) == pytest.approx(
            best[-1]
        )


def test_token_ids_are_compatible_with_sentencepiece(model, texts):
    reference = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    assert reference.decode(model.encode(pa.array(texts)).to_pylist()) == texts
    assert model.decode(pa.array(reference.encode(texts))).to_pylist() == texts


def test_edge_case_texts_round_trip(spark, model):
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        "▁ a▁b ",
        "<s><0x41>",
        corpora.generate_text(random.Random(13), 100_000),
    ]
    for batch in (texts, [None], [""], []):
        assert (
            evaluate_expression(
                spark,
                lambda col: unigram.decode(unigram.encode(col, model), model),
                batch,
            )
            == batch
        )


def test_decode_handles_special_and_invalid_token_ids(model):
    bos_id, lead_byte_id = 1, 3 + 0xC3
    id_lists = [[bos_id], [0], [-1, None, 10**6], [lead_byte_id], None]
    assert model.decode(pa.array(id_lists)).to_pylist() == [
        "",
        "⁇ ",
        "⁇  ⁇  ⁇ ",
        "�",
        None,
    ]
