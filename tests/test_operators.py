"""Tests for the generic operators, covering multi-partition groups and graph edge cases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.operators import hierarchy, ordering
from ledgerspark.operators.merge import upsert
from ledgerspark.operators.tenancy import KeySet, TenantSet
from ledgerspark.session import settings
from ledgerspark.tables import COST_CENTERS
from tests.helpers import assert_same_rows, make_dataframe, rows, values


@pytest.fixture
def events(spark):
    """Yield skewed events where one group holds most rows and spans many partitions."""
    rng = random.Random(7)
    records = [
        {
            "group": rng.choice(["hot"] * 8 + ["a", "b", "z"]),
            "at": event_time,
            "value": "steady" if 100 < event_time < 400 else rng.choice("xxy"),
            "weight": rng.choice([None, 1, 2]),
        }
        for event_time in rng.sample(range(600), 600)
    ]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 17,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, many_partitions_conf):
        yield spark.createDataFrame(pa.Table.from_pylist(records))


def add_window_row_numbers(df, partition_by):
    order_by = [F.desc_nulls_first("weight"), "at"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return order_by, df.withColumn("row_no", row_number)


@pytest.mark.parametrize("group", [[], ["group"]])
def test_number_rows_matches_window_function(events, group):
    order_by, expected_df = add_window_row_numbers(events, group)
    assert_same_rows(
        rows(ordering.number_rows(events, group, order_by)), rows(expected_df)
    )


@pytest.mark.parametrize("threshold", [1000, 5])
def test_top_per_group_matches_window_function(spark, events, threshold):
    order_by, expected_df = add_window_row_numbers(events, ["group"])
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = rows(ordering.top_per_group(events, ["group"], order_by, 70))
    assert_same_rows(
        top_rows, (row for row in rows(expected_df) if row["row_no"] <= 70)
    )


def test_streaks_are_merged_across_partitions(events):
    expected = []
    sorted_rows = sorted(rows(events), key=lambda row: (row["group"], row["at"]))
    for group, group_rows in groupby(sorted_rows, lambda row: row["group"]):
        streaks = [
            (v, [row["at"] for row in streak])
            for v, streak in groupby(group_rows, lambda r: r["value"])
        ]
        starts = [times[0] for _, times in streaks] + [None]
        expected += [
            (
                group,
                streak_no,
                value,
                len(times),
                times[0],
                times[-1],
                starts[streak_no],
            )
            for streak_no, (value, times) in enumerate(streaks, 1)
        ]
    actual_df = ordering.collapse_streaks(
        events, ["group"], ["at"], "value"
    ).selectExpr(
        "group",
        "stretch_no",
        "value",
        "length",
        "first.at AS a",
        "last.at AS b",
        "next.at AS c",
    )
    assert values(actual_df) == expected


def test_upsert_overwrites_with_null_and_applies_defaults_only_on_insert(spark):
    existing_rows = [
        {"centro_id": "kept", "nome": "K"},
        {"centro_id": "changed", "nome": "C"},
    ]
    incoming_rows = [{"centro_id": "changed"}, {"centro_id": "new", "nome": "N"}]
    merged_df = upsert(
        make_dataframe(spark, COST_CENTERS, existing_rows, empresa_id="T"),
        make_dataframe(spark, COST_CENTERS, incoming_rows, empresa_id="T").drop(
            "ativo"
        ),
        COST_CENTERS.key,
        on_insert={"ativo": True},
    )
    assert values(merged_df, "centro_id", "nome", "ativo") == [
        ("changed", None, None),
        ("kept", "K", None),
        ("new", "N", True),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_tenant_set_results_match_with_and_without_broadcast(spark, broadcast_limit):
    df = make_dataframe(
        spark, COST_CENTERS, ({"empresa_id": t} for t in ("a", "a", "", "b", None))
    )
    tenant_set = TenantSet(
        df.where("NOT empresa_id <=> 'b'"), broadcast_limit=broadcast_limit
    )
    assert len(tenant_set) == 2
    assert values(tenant_set.keep(df), "empresa_id") == [("",), ("a",), ("a",)]
    assert values(tenant_set.drop(df), "empresa_id") == [(None,), ("b",)]


@pytest.mark.parametrize(
    "condition, count", [("id < 40", 40), ("id * id < 0", 0), ("false", 0)]
)
def test_key_set_size_does_not_rescan_keys(spark, condition, count, monkeypatch):
    numbers_df = (
        spark.range(100)
        .repartition(4)
        .where(condition)
        .withColumn("twice", F.col("id") * 2)
    )
    materialized_df, derived_keys = KeySet.along_with(numbers_df, ["id"])
    standalone_keys = KeySet(numbers_df.union(numbers_df).select("id"))
    monkeypatch.setattr(
        type(materialized_df), "agg", lambda *_: pytest.fail("the keys were read again")
    )
    assert len(derived_keys) == len(standalone_keys) == count
    assert values(materialized_df) == [(number, 2 * number) for number in range(count)]


def make_parent_maps() -> dict[str, dict]:
    rng = random.Random(3)
    return {
        "deep": {n: n - 1 if n else None for n in range(70)},
        "dangling": {n: n + 1 for n in range(5)},
        "long loop with a tail": {
            n: (n + 1) % 37 if n < 37 else n - 1 for n in range(60)
        },
        "own parent": {0: 0, 1: 0, 2: None},
        "random": {n: rng.choice([None, *range(90)]) for n in range(80)},
    }


def get_ancestors(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def make_nodes_df(spark, parent_maps):
    records = [
        {"empresa_id": tenant, "node": node, "parent": parent, "weight": node + 1}
        for tenant, parents in parent_maps.items()
        for node, parent in parents.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def test_find_roots_returns_root_and_depth(spark):
    expected = []
    for tenant, parents in make_parent_maps().items():
        for node in parents:
            path = get_ancestors(parents, node)
            has_root = parents[path[-1]] not in parents
            expected.append(
                (
                    tenant,
                    node,
                    *((path[-1], len(path) - 1) if has_root else (None, None)),
                )
            )
    roots_df = hierarchy.find_roots(make_nodes_df(spark, make_parent_maps()))
    actual_df = roots_df.selectExpr("empresa_id", "node", "root.node AS root", "depth")
    assert Counter(values(actual_df)) == Counter(expected)


@pytest.mark.parametrize(
    "maps", [make_parent_maps(), {"only a loop": {n: (n + 1) % 9 for n in range(9)}}]
)
def test_subtree_totals_count_each_node_once(spark, maps):
    expected = Counter()
    for tenant, parents in maps.items():
        for node in parents:
            expected.update(
                {
                    (tenant, ancestor): node + 1
                    for ancestor in get_ancestors(parents, node)
                }
            )
    totals = values(hierarchy.subtree_totals(make_nodes_df(spark, maps), ["weight"]))
    assert totals == sorted((*key, weight) for key, weight in expected.items())
