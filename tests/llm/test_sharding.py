"""Tests for bounded-load consistent hashing: per-key assignment and key movement on resharding."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import chain
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.sharding import HashRing, assign_shards, shard_capacities
from tests.helpers import values
from tests.llm import corpora


def test_overflow_moves_clockwise_until_shards_are_balanced(spark):
    keys_df = spark.range(203).toDF("doc_id")
    ring = HashRing(range(5), virtual_nodes=3)
    capacities = shard_capacities(203, 5, 0)
    loads = Counter()
    expected = []
    pending = values(
        keys_df.select(
            F.xxhash64("doc_id", F.lit("priority")), "doc_id", F.xxhash64("doc_id")
        )
    )
    while pending:
        available_shards = {
            shard for shard in range(5) if loads[shard] < capacities[shard]
        }
        batch, pending = pending, []
        for priority, key, position in batch:
            clockwise = chain(
                ring.owners[bisect_left(ring.points, position) :], ring.owners
            )
            shard = next(owner for owner in clockwise if owner in available_shards)
            if loads[shard] < capacities[shard]:
                expected.append((key, shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append((priority, key, position))
    assert values(assign_shards(keys_df, 5, virtual_nodes=3)) == sorted(expected)
    assert sorted(loads.values()) == [40, 40, 41, 41, 41]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_adding_a_shard_reassigns_a_proportional_share_of_keys(spark, slack):
    keys_df = spark.range(20_000).selectExpr("concat('key ', id) AS name")
    before, after = (
        values(assign_shards(keys_df, n, "name", slack=slack)) for n in (4, 5)
    )
    assert mean(old[1] != new[1] for old, new in zip(before, after)) < 0.25
    assert max(Counter(shard for _, shard, _ in after).values()) <= (1 + slack) * 4000


def test_duplicate_and_null_keys_with_more_shards_than_keys(spark):
    docs = corpora.make_dirty_documents(
        corpora.documents(spark, {1: None, 2: "", 3: "text"})
    )
    ids, shards, slots = zip(*values(assign_shards(docs, 16)))
    assert (ids, len(set(shards)), slots) == ((1, 2, 3), 3, (0, 0, 0))
