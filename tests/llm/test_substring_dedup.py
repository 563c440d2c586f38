"""Tests for suffix sorting against sorted(), and substring deduplication against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import substring_dedup
from ledgerspark.llm.anchors import find_runs
from ledgerspark.llm.arrays import RaggedArray
from ledgerspark.llm.deep_shallow import BlindTrie, SuffixSorter
from tests.helpers import values
from tests.llm import corpora
from tests.llm.corpora import documents, mutate_text, generate_text

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=12
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1))
def test_blind_trie_iterates_in_sorted_order(strings):
    trie = BlindTrie(strings[0])
    for string in strings:
        trie.insert(string)
    assert list(trie) == sorted(set(strings))


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 150), st.sampled_from([8, 32]))
def test_sorts_suffixes_in_byte_order(data, depth, shallow_depth):
    starts = np.arange(len(data))
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), shallow_depth)
    order, is_new = sorter.sort(starts, np.minimum(depth, len(data) - starts))
    expected = sorted(data[start : start + depth] for start in starts)
    assert [data[start : start + depth] for start in order] == expected
    assert is_new.tolist() == [
        curr != prev for prev, curr in zip([None, *expected], expected)
    ]


@pytest.mark.parametrize("window", [8, 33, 100])
def test_runs_cover_each_window_once_with_content_defined_anchors(window):
    long_text = generate_text(random.Random(window), 6000).encode()
    texts = [b"", long_text, b"short", long_text[777:], b"x" * 999, b""]
    runs = find_runs(RaggedArray.of_bytes(pa.array(texts)), window)
    anchors = {}
    covered = []
    for text_index, run_start, count, anchor in zip(
        *(column.tolist() for column in runs)
    ):
        for start in range(run_start, run_start + count):
            covered.append((text_index, start))
            assert (
                anchors.setdefault(texts[text_index][start : start + window], anchor)
                == anchor
            )
    assert covered == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(2)
    passage = generate_text(rng, 40)
    original = generate_text(rng, 200)
    long_text = generate_text(rng, 60_000)
    digits = "".join(rng.choices("0123456789", k=300))
    cases = [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[150:250]}]",
        digits[10:70],
        digits[70:130],
    ]
    cases += [
        "é" + passage + "é",
        "©" + passage + "è",
        long_text + long_text[5000:9000],
        long_text[200_000:],
    ]
    cases += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    cases += [
        f"{generate_text(rng, 9)} {(f'<{n}>' * 60)[:n]} {generate_text(rng, 9)}"
        for n in range(98, 170)
    ]
    cases += [mutate_text(rng, original, rng.randrange(8)) for _ in range(30)]
    return corpora.assign_random_ids([*cases, *corpora.EDGE_CASE_TEXTS * 2], rng)


@pytest.mark.parametrize(("window", "anchor_runs"), [(100, 2**14), (100, 8), (21, 16)])
def test_spans_are_exact_regardless_of_anchor_salting(
    spark, texts, window, anchor_runs
):
    masks = corpora.mark_repeated_bytes(texts, window)
    spans_df = substring_dedup.find_duplicate_spans(
        documents(spark, texts), window, anchor_runs
    )
    assert values(spans_df) == [
        (n, *run.span()) for n in masks for run in re.finditer(b"\1+", masks[n])
    ]


def test_removes_only_duplicate_bytes(spark, texts):
    deduped_df = substring_dedup.remove_duplicate_bytes(documents(spark, texts))
    assert values(deduped_df, "doc_id", "n_bytes", "kept") == [
        (
            n,
            len(mask),
            bytes(
                byte
                for byte, is_duplicate in zip((texts[n] or "").encode(), mask)
                if not is_duplicate
            ),
        )
        for n, mask in corpora.mark_repeated_bytes(texts, 100).items()
    ]


def test_dedup_preserves_character_boundaries_and_columns(spark, texts):
    def build_expected_text(text, mask):
        flags = iter(mask)
        return text and "".join(
            c for c in text if not all([next(flags) for _ in c.encode()])
        )

    docs = corpora.make_dirty_documents(documents(spark, texts))
    deduped_df = substring_dedup.drop_duplicate_passages(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "edits") == [
        (n, build_expected_text(texts[n], mask), "extra")
        for n, mask in corpora.mark_repeated_bytes(texts, 100).items()
    ]
