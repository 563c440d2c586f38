"""Tests that writes are atomic, rewrite only affected partitions and never delete files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.sources.snapshot import Snapshot
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import ACCOUNTS, COST_CENTERS
from tests.books import count_write_shuffle_rows, get_written_partitions
from tests.helpers import make_dataframe, values

# Each tenant hashes to a different one of the four buckets.
TENANTS = ["a", "b", "d", "e"]


def make_cost_centers_df(spark, tenant_ids, name="old"):
    return make_dataframe(
        spark,
        COST_CENTERS,
        ({"empresa_id": t} for t in tenant_ids),
        centro_id="1",
        nome=name,
    )


def names(warehouse):
    return values(warehouse.read(COST_CENTERS), "empresa_id", "nome")


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(COST_CENTERS, make_cost_centers_df(spark, TENANTS))
    return warehouse


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.has(ACCOUNTS)
    assert warehouse.read(ACCOUNTS).isEmpty()
    assert dict(warehouse.read(ACCOUNTS).dtypes) == ACCOUNTS.columns


def test_single_tenant_read_prunes_other_buckets(filled):
    tenant_df = filled.read(COST_CENTERS, "d")
    assert values(tenant_df, "empresa_id") == [("d",)]
    assert (
        len(tenant_df.inputFiles()),
        len(filled.read(COST_CENTERS).inputFiles()),
    ) == (1, 4)


def test_replace_rewrites_only_affected_buckets_including_emptied_ones(spark, filled):
    original_df = filled.read(COST_CENTERS)
    affected_partitions = filled.partitions(
        COST_CENTERS, TenantSet(make_cost_centers_df(spark, ["a", "b"]))
    )
    assert values(affected_partitions.read(), "empresa_id") == [("a",), ("b",)]
    affected_partitions.replace(make_cost_centers_df(spark, ["a"], "new"))

    assert names(filled) == [("a", "new"), ("d", "old"), ("e", "old")]
    assert (
        len(set(original_df.inputFiles()) & set(filled.read(COST_CENTERS).inputFiles()))
        == 2
    )
    assert values(original_df, "nome") == [("old",)] * 4
    assert [Path(folder).is_dir() for folder in filled.unused_folders()] == [True, True]


def test_uncommitted_write_is_invisible_and_listed_as_unused_only_once_superseded(
    spark, filled
):
    failing_df = make_cost_centers_df(spark, ["a"]).withColumn(
        "nome", F.raise_error("disk full")
    )
    with pytest.raises(PySparkException, match="disk full"):
        filled.swap(
            COST_CENTERS, TenantSet(make_cost_centers_df(spark, ["a"])), failing_df
        )
    assert len(names(filled)) == 4
    assert filled.unused_folders() == []

    filled.put(COST_CENTERS, make_cost_centers_df(spark, ["b"], "new"))
    assert names(filled) == [("a", "old"), ("b", "new"), ("d", "old"), ("e", "old")]
    assert f"{filled.root}/dim_centro_custo/write=000000002" in filled.unused_folders()


def test_removing_unused_folders_preserves_table_contents(spark, filled, tmp_path):
    filled.put(COST_CENTERS, make_cost_centers_df(spark, TENANTS, "second"))
    filled.swap(
        COST_CENTERS,
        TenantSet(make_cost_centers_df(spark, ["a", "b"])),
        make_cost_centers_df(spark, ["b"], "third"),
    )
    unused_paths = filled.unused_folders()
    copy_path = shutil.copytree(
        filled.root,
        tmp_path / "copy",
        ignore=lambda folder, entries: [
            name for name in entries if f"{folder}/{name}" in unused_paths
        ],
    )
    assert len(list(copy_path.rglob("*.parquet"))) == 3
    assert names(Warehouse(spark, copy_path)) == [
        ("b", "third"),
        ("d", "second"),
        ("e", "second"),
    ]


def test_refresh_skips_unchanged_tenants(spark, filled):
    updates_df = make_cost_centers_df(spark, ["a", "b"]).union(
        make_cost_centers_df(spark, ["d"], None)
    )
    written_partitions = get_written_partitions(
        lambda: filled.refresh(COST_CENTERS, TenantSet(updates_df), updates_df), filled
    )
    assert len(written_partitions[COST_CENTERS.name]) == 1
    assert names(filled) == [("a", "old"), ("b", "old"), ("d", None), ("e", "old")]


def test_refresh_detects_value_moved_to_adjacent_column(spark, warehouse):
    for column in ("nome", "tipo"):
        accounts_df = make_dataframe(
            spark, ACCOUNTS, [{"empresa_id": "a", "conta_id": "1", column: "cash"}]
        )
        warehouse.refresh(ACCOUNTS, TenantSet(accounts_df), accounts_df)
    assert values(warehouse.read(ACCOUNTS), "nome", "tipo") == [(None, "cash")]


def test_table_can_be_rebucketed(spark, filled):
    Warehouse(spark, filled.root, buckets=2).rewrite(COST_CENTERS)
    filled.put(COST_CENTERS, make_cost_centers_df(spark, ["a"], "new"))
    assert len(filled.read(COST_CENTERS).inputFiles()) == 2
    assert values(filled.read(COST_CENTERS, "a"), "nome") == [("new",)]


def test_first_write_copies_all_seed_rows(spark, tmp_path):
    make_cost_centers_df(spark, TENANTS).write.parquet(
        str(tmp_path / "export" / "dim_centro_custo.parquet")
    )
    seeded_warehouse = Warehouse(
        spark, tmp_path / "warehouse", Snapshot(spark, tmp_path / "export")
    )
    seeded_warehouse.put(COST_CENTERS, make_cost_centers_df(spark, ["f"], "new"))
    assert len(names(Warehouse(spark, seeded_warehouse.root))) == 5


@pytest.fixture
def crowded(spark, tmp_path):
    """Return a single-bucket warehouse with 10 rows for tenant ``a`` and 11,990 for ``large``."""
    warehouse = Warehouse(spark, tmp_path / "crowded", buckets=1)
    skewed_df = spark.range(12_000).selectExpr(
        "IF(id < 10, 'a', 'large') AS empresa_id",
        "id AS centro_id",
        "sha2(string(id), 256) nome",
    )
    warehouse.replace(COST_CENTERS, skewed_df)
    return warehouse


@pytest.mark.parametrize("broadcast", [True, False])
def test_swap_avoids_shuffling_colocated_tenants_when_broadcasting(
    spark, crowded, broadcast
):
    other_tenant_rows = values(crowded.read(COST_CENTERS, "large"))
    updates_df = make_cost_centers_df(spark, ["a"], "new")
    tenants = (
        TenantSet(updates_df) if broadcast else TenantSet(updates_df, broadcast_limit=0)
    )
    shuffled_rows = count_write_shuffle_rows(
        lambda: crowded.swap(COST_CENTERS, tenants, updates_df)
    )
    assert shuffled_rows == 1 if broadcast else shuffled_rows > len(other_tenant_rows)
    assert values(crowded.read(COST_CENTERS, "a"), "nome") == [("new",)]
    assert values(crowded.read(COST_CENTERS, "large")) == other_tenant_rows


def test_partition_file_count_stays_bounded(spark, crowded):
    file_counts = []
    for tenant_id in "uvwxy":
        crowded.put(COST_CENTERS, make_cost_centers_df(spark, [tenant_id]))
        file_counts.append(len(crowded.read(COST_CENTERS).inputFiles()))
    assert file_counts[0] == 2 and max(file_counts) <= 5 and file_counts[-1] <= 2
    assert crowded.read(COST_CENTERS).count() == 12_005


def test_hex_digests_are_compressed_on_disk(crowded):
    assert crowded.size(COST_CENTERS) < 12_000 * 48
