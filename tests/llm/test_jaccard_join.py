"""Tests for the metric-space join and its helpers against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import voronoi
from ledgerspark.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    part_signatures,
)
from ledgerspark.llm.overlap import RegionMember
from ledgerspark.llm.shingles import word_shingle_sets
from ledgerspark.llm.sieve import KEY_ID_DTYPE, find_duplicate_keys
from ledgerspark.llm.union_find import connected_components
from tests.helpers import values
from tests.llm import corpora
from tests.llm.corpora import documents, mutate_text, generate_text


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicate clusters that share a passage, plus a chain of cumulative edits."""
    passage, texts = generate_text(rng, 60), []
    for size in (45, 40, 12, 12, 3, 2):
        original = f"{passage} {generate_text(rng, 70)}"
        texts += [mutate_text(rng, original, rng.randrange(4)) for _ in range(size)]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(mutate_text(rng, texts[-1], 1))
    return texts


def expected_components(texts: dict, width: int, threshold: str) -> list[tuple]:
    sets = {
        doc_id: corpora.get_word_shingles(text, width) for doc_id, text in texts.items()
    }
    edges = corpora.find_jaccard_pairs(sets, threshold)
    find_root = corpora.build_component_lookup(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(sets[doc_id]), find_root(doc_id), degrees[doc_id])
        for doc_id in texts
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(1)
    long_text = generate_text(rng, 30_000)
    borderline_words = corpora.words(rng, 23)
    cases = [
        "One Two",
        "one\ttwo\n",
        "Él",
        "él",
        long_text,
        mutate_text(rng, long_text, 50),
    ]
    cases += [" ".join(borderline_words[:count]) for count in (23, 20, 17)]
    unrelated = [generate_text(rng, rng.randrange(1, 80)) for _ in range(30)]
    return corpora.assign_random_ids(
        [
            *generate_near_duplicates(rng),
            *cases,
            *unrelated,
            *corpora.EDGE_CASE_TEXTS * 2,
        ],
        rng,
    )


@pytest.mark.parametrize("region_weight", [2**21, 6000])
def test_components_and_degrees_match_brute_force(spark, texts, region_weight):
    components_df = jaccard_components(documents(spark, texts), 4, 0.85, region_weight)
    assert values(components_df) == expected_components(texts, 4, "0.85")


def test_dedup_keeps_lowest_id_per_component_and_preserves_columns(spark, texts):
    docs = corpora.make_dirty_documents(documents(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    expected_ids = sorted(
        {root for _, _, root, _ in expected_components(texts, 5, "0.8")}
    )
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "id") == [
        (n, texts[n], "extra") for n in expected_ids
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "0.85", "1"])
def test_recursive_join_finds_each_pair_exactly_once(threshold):
    sets = word_shingle_sets(
        pa.array(generate_near_duplicates(random.Random(threshold))), 4
    ).split()
    members = [RegionMember(row, items, ()) for row, items in enumerate(sets)]
    blocks = voronoi.join_region(members, Fraction(threshold))
    actual = sorted(tuple(sorted(pair)) for block in blocks for pair in zip(*block))
    assert actual == corpora.find_jaccard_pairs(
        dict(enumerate(map(set, sets))), threshold
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (20, 50, 80, 85, 99)]
)
def test_sets_at_threshold_share_a_signature_at_every_size(threshold):
    rng, sets = np.random.default_rng(0), []
    for union_size in [*range(1, 70)] * 20 + [*range(70, 700)]:
        items = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = int(union_size * (1 - threshold))
        num_right_only = rng.choice([0, diff_size // 2, rng.integers(diff_size + 1)])
        sets += [
            items[num_right_only:].tobytes(),
            items[: union_size - diff_size + num_right_only].tobytes(),
        ]
    keys, ids = part_signatures(
        pa.record_batch({"id": range(len(sets)), "text": sets}), threshold
    )
    left, right = (
        set(zip(keys[ids % 2 == side], ids[ids % 2 == side] // 2)) for side in (0, 1)
    )
    assert len({pair for _, pair in left & right}) == len(sets) // 2


def test_only_sets_near_a_boundary_are_replicated_to_a_later_cell():
    pivots = [np.arange(0, 100), np.arange(100, 200)]
    sets = [
        np.arange(5, 100),
        np.arange(45, 150),
        np.arange(50, 155),
        np.arange(500, 600),
    ]
    membership = voronoi.cells(sets, pivots, radius=0.1)
    assert [np.flatnonzero(row).tolist() for row in membership] == [
        [0],
        [0, 1],
        [1],
        [2],
    ]


def split_one_region(spark, sets: list[np.ndarray]) -> voronoi.SplitResult:
    table = pa.table(
        {"id": range(len(sets)), "shingles": [items.tobytes() for items in sets]}
    )
    initial_columns = {
        "region": F.lit(0).cast("long"),
        "marks": F.array().cast("array<long>"),
    }
    members_df = spark.createDataFrame(table).withColumns(
        initial_columns | {"weight": F.lit(100)}
    )
    return voronoi.split_regions(members_df, Fraction("0.85"), capacity=1000)


def test_oversized_region_is_split_by_cluster(spark):
    split = split_one_region(
        spark, [np.arange(100) + 1000 * (n % 5) + n // 5 for n in range(50)]
    )
    region_stats_df = split.members.groupBy("region").agg(
        F.count("*"), F.count_distinct(F.col("id") % 5)
    )
    assert values(region_stats_df.drop("region")) == [(10, 1)] * 5


def test_dense_cluster_core_is_only_compared_with_non_core_members(spark):
    near_duplicates = [np.append(np.arange(99), 1000 + n) for n in range(2000)]
    split = split_one_region(spark, [*near_duplicates, np.arange(10, 110)])
    assert split.cores.count() == len(near_duplicates)
    assert split.members.count() < 1.25 * len(near_duplicates)


def test_union_find_contracts_chains_and_stars_over_many_tasks(spark):
    edges = [(n, n + 1) for n in range(-100, 300)] + [
        (5000, n) for n in range(1000, 1300)
    ]
    edges += [(7000, 7000), (7002, 7001), (7001, 7002)]
    find_root = corpora.build_component_lookup(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links=120
    )
    assert values(components_df) == sorted(
        {(node, find_root(node)) for edge in edges for node in edge}
    )


def test_find_duplicate_keys_keeps_all_records_of_a_hot_key(spark):
    df = spark.range(0, 3000, 1, 4).withColumn("text", F.lit(""))

    def emit_keys(batch):
        ids = batch["id"].to_numpy()
        return np.where(ids % 3, ids % 2990, -7), ids

    duplicates_df = find_duplicate_keys(df, emit_keys, KEY_ID_DTYPE, expected=3000)
    keys = {n: n % 2990 if n % 3 else -7 for n in range(3000)}
    counts = Counter(keys.values())
    assert values(duplicates_df) == sorted(
        (key, n) for n, key in keys.items() if counts[key] > 1
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, {}), threshold=0)
