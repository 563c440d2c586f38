"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.frames import lookup_join
from ledgerspark.operators.staging import payloads_to_versions
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.queries import finance, ingestion, mart, monitoring
from ledgerspark.queries.context import read
from ledgerspark.session import new_scratch_path, settings, get_checkpoint_dir
from ledgerspark.tables import COST_CENTERS, FEED_RECORDS
from tests.helpers import get_executed_plan

# Simulate terabyte-scale planning on small data: disable auto-broadcast and lower skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


def identified_records(spark, data):
    return payloads_to_versions(read(spark, data, FEED_RECORDS))


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where one tenant holds a third of the rows."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 'hot', string(id % 997)) AS empresa_id",
            "md5(string(id)) AS centro_id",
        )


@pytest.mark.parametrize(
    "query",
    [
        mart.fact_installment,
        mart.fact_sale,
        finance.staging_to_aging,
        finance.settlement_period,
        ingestion.unwrap_envelope,
        identified_records,
    ],
)
def test_json_is_parsed_once_per_row_in_jvm(spark, odd_export, query):
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        plan = get_executed_plan(query(spark, odd_export))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [finance.running_balance, finance.aging_detail, finance.income_statement]
)
def test_tenant_filter_is_pushed_down_and_columns_are_pruned(spark, odd_export, query):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(query(spark, odd_export).where("empresa_id = 'big'"))
    scans = re.findall("FileScan.*", plan)
    assert scans and all(
        "EqualTo(empresa_id,big)" in s and "descricao" not in s for s in scans
    )


@pytest.mark.parametrize(
    "query",
    [finance.installments_recent, finance.sales_recent, monitoring.sync_history],
)
def test_listings_apply_window_group_limit_before_shuffle(spark, odd_export, query):
    plan = get_executed_plan(query(spark, odd_export))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_mapping_staged_records_does_not_shuffle(spark, odd_export):
    assert "Exchange" not in get_executed_plan(mart.fact_installment(spark, odd_export))


def test_lookup_uses_skew_join_between_two_aggregations(skewed):
    counts_df = skewed.groupBy("empresa_id").count()
    joined_df = lookup_join(skewed, counts_df, ["empresa_id"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("empresa_id", "count").agg(F.max("centro_id"))
    )


def test_tenant_set_is_broadcast_only_within_size_limit(skewed):
    assert "BroadcastHashJoin" in get_executed_plan(TenantSet(skewed).keep(skewed))
    plan = get_executed_plan(TenantSet(skewed, broadcast_limit=1000).keep(skewed))
    assert "Broadcast" not in plan
    assert "skew=true" in plan


def test_skewed_tenant_is_written_by_multiple_tasks(warehouse, skewed):
    warehouse.replace(COST_CENTERS, skewed)
    assert len(warehouse.read(COST_CENTERS, "hot").inputFiles()) > 4


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": "hdfs://shared/space/"}):
            assert new_scratch_path(spark, "job").startswith("hdfs://shared/space/job-")


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
