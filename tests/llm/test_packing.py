"""Tests for Karmarkar-Karp differencing against a reference, and token packing round trips."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm import tokenizing
from ledgerspark.llm.differencing import pack_into_windows, partition
from ledgerspark.llm.packing import assemble_sequences, pack_documents
from ledgerspark.llm.queries import BYTE_PAIR_TOKENIZER
from ledgerspark.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.helpers import rows
from tests.llm import corpora


def reference_partition_sums(sizes: list[int], ways: int) -> list[int]:
    partials = [[0] * (ways - 1) + [size] for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(partials, key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(map(sum, zip(left, reversed(right)))))
    return partials[0]


@pytest.mark.parametrize("ways", [1, 2, 3, 17])
def test_partition_sums_match_reference(ways):
    sizes = random.Random(ways).sample(range(1, 10**9), 60)
    subsets = partition(np.array(sizes), ways)
    assert sorted(np.bincount(subsets, sizes)) == reference_partition_sums(sizes, ways)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100)))
def test_windows_are_non_empty_and_within_capacity(sizes):
    loads = np.bincount(pack_into_windows(np.array(sizes, np.int64), 100), sizes)
    assert all(0 < load <= 100 for load in loads)


def test_window_count_increases_only_if_capacity_is_exceeded():
    assert pack_into_windows(np.array([6, 6, 4, 4]), 10).max() + 1 == 2
    assert pack_into_windows(np.array([6, 6, 6]), 10).max() + 1 == 3


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    rng = random.Random(10)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\xa0 　'sé1.<日🙂",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += corpora.EDGE_CASE_TEXTS
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    encoder = TextEncoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for batch in (slice(50), slice(50), slice(2000), slice(1000, None)):
        assert (
            encoder.encode(pa.array(texts[batch])).to_lists().to_pylist()
            == expected[batch]
        )


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(11)
    path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    random_texts = [corpora.generate_text(rng, rng.randrange(90)) for _ in range(600)]
    texts = corpora.assign_random_ids(
        [*random_texts, *corpora.EDGE_CASE_TEXTS, " a" * 255, random_texts[0] * 3000],
        rng,
    )
    chunks_df = pack_documents(
        corpora.make_dirty_documents(corpora.documents(spark, texts)),
        path,
        1,
        capacity=256,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in rows(assemble_sequences(chunks_df, pad_id=99_999, capacity=256))
    }
    tokens_by_doc = defaultdict(list)
    for chunk in rows(chunks_df.orderBy("start")):
        assert chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
        assert chunk["length"] == min(256, chunk["doc_tokens"] - chunk["start"])
        sequence = sequences[chunk["sequence_id"]]
        offset = chunk["offset"]
        tokens_by_doc[chunk["doc_id"]] += sequence[offset : offset + chunk["length"]]

    tokenizer = Tokenizer.from_file(str(path))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in texts.items()
    }
    padding = sum(ids.count(99_999) for ids in sequences.values())
    assert padding + sum(map(len, tokens_by_doc.values())) == 256 * len(sequences)
    assert padding < 0.03 * 256 * len(sequences)
