"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from ledgerspark.llm import execution
from ledgerspark.llm.corpus import WHITESPACE
from ledgerspark.llm.line_dedup import (
    LineMatcher,
    drop_duplicate_lines,
    duplicate_lines,
)
from tests.helpers import values
from tests.llm import corpora
from tests.llm.corpora import documents, mutate_text, generate_text


def shingles(line: str) -> set[str]:
    return {line[start : start + 7] for start in range(max(1, len(line) - 6))}


def expected_duplicates(texts: dict) -> dict[tuple, tuple]:
    sets = {
        (doc_id, line_number): shingles(line.strip(WHITESPACE))
        for doc_id, text in texts.items()
        for line_number, line in enumerate((text or "").split("\n"))
        if line.strip(WHITESPACE)
    }
    find_root = corpora.build_component_lookup(corpora.find_jaccard_pairs(sets, "0.8"))
    return {
        line_key: find_root(line_key)
        for line_key in sets
        if find_root(line_key) != line_key
    }


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(3)
    originals = [generate_text(rng, count) for count in (12, 30, 30, 60)]
    long_text = generate_text(rng, 20_000)

    def generate_line() -> str:
        near_duplicate = mutate_text(rng, rng.choice(originals), rng.randrange(5))
        return rng.choice(
            [
                near_duplicate,
                near_duplicate,
                f" {near_duplicate}\r",
                generate_text(rng, 20),
                "",
                "Home",
                "Hom",
            ]
        )

    random_texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 9)))
        for _ in range(90)
    ]
    return corpora.assign_random_ids(
        [
            *random_texts,
            long_text,
            mutate_text(rng, long_text, 99),
            *corpora.EDGE_CASE_TEXTS * 2,
        ],
        rng,
    )


@pytest.mark.parametrize("region_weight", [2**21, 4000])
def test_all_but_the_first_line_of_each_component_are_duplicates(
    spark, texts, region_weight
):
    duplicates_df = duplicate_lines(
        documents(spark, texts), region_weight=region_weight
    )
    assert values(duplicates_df) == sorted(
        duplicate + canonical
        for duplicate, canonical in expected_duplicates(texts).items()
    )


def test_drops_duplicate_lines_with_broadcast_disabled(spark, texts, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    duplicates = expected_duplicates(texts)
    docs = corpora.make_dirty_documents(documents(spark, texts))

    def build_expected_text(doc_id, text):
        lines = enumerate((text or "").split("\n"))
        return text and "\n".join(
            line for n, line in lines if (doc_id, n) not in duplicates
        )

    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "_key_hash") == [
        (doc_id, build_expected_text(doc_id, text), "extra")
        for doc_id, text in sorted(texts.items())
    ]


def test_lsh_recall_near_threshold_matches_theoretical_rate():
    rng, matcher, pairs = random.Random(4), LineMatcher(), []
    while len(pairs) < 1000:
        line = generate_text(rng, 40)
        left, right = shingles(line), shingles(edited := mutate_text(rng, line, 2))
        if 0.8 <= len(left & right) / len(left | right) < 0.83:
            pairs += [(line, edited)]
    keys = [
        matcher.band_keys(pa.record_batch({"id": range(1000), "text": side}))[0]
        for side in zip(*pairs)
    ]
    band_matches = (keys[0] == keys[1]).reshape(matcher.bands, -1)
    assert matcher.recall(0.8) > 0.998
    assert band_matches.any(axis=0).mean() >= 0.995
    assert band_matches.mean() == pytest.approx(0.815**matcher.band_rows, abs=0.02)


def test_core_contains_only_lines_matching_connected_pivots():
    rng = random.Random(5)
    text = generate_text(rng, 300)
    unrelated = generate_text(rng, 150)
    # Each of these lines matches only its neighbours.
    chain = [text[start : start + 1000] for start in range(0, 560, 80)]
    lines = pa.array([*chain, unrelated])
    pivots = pa.array([*chain[2:5], unrelated])
    in_core = LineMatcher().reach_central_pivot(lines, pivots).to_pylist()
    assert in_core == [False, True, True, True, True, True, False, False]
