"""Tests for lookup tables and totals computed during materialization."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import execution
from ledgerspark.llm.execution import LookupTable, materialize_with_total
from tests.helpers import values


@pytest.mark.parametrize(
    "condition, expected", [("id < 5", 10), ("id * id < 0", 0), ("false", 0)]
)
def test_total_matches_materialized_rows_including_empty_input(
    spark, condition, expected
):
    numbers_df = spark.range(100).where(condition).repartition(3).distinct()
    materialized_df, total = materialize_with_total(numbers_df, F.col("id"))
    assert total == sum(number for (number,) in values(materialized_df)) == expected


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookup_join_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", limit)
    lookup = LookupTable(
        spark.range(2).selectExpr("id", "-id AS negated"), "id", row_bytes=10
    )
    left_df = spark.range(1, 3).selectExpr("id", "'own' AS _row")
    assert lookup.size == 20
    assert values(lookup.join_to(left_df, "left")) == [(1, "own", -1), (2, "own", None)]
    assert values(lookup.join_to(left_df, "left_anti")) == [(2, "own")]
