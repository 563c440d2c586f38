"""Shared query utilities: the default as-of time and table access."""

from __future__ import annotations

from datetime import UTC, datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.tenancy import count_rows_per_tenant
from ledgerspark.session import new_scratch_path
from ledgerspark.sources.snapshot import Snapshot, TableSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import TENANT, Table

# Default as-of time, fixed so that query results are reproducible.
NOW = datetime(2024, 3, 31, 12, tzinfo=UTC)
TODAY = NOW.date()

# A path to an export or warehouse directory, or an already open table source.
DataSource = str | TableSource


def open_tables(spark: SparkSession, data: DataSource) -> TableSource:
    """Open a path as a warehouse or snapshot, or return an existing table source unchanged."""
    if not isinstance(data, str | PathLike):
        return data
    warehouse = Warehouse(spark, data)
    return warehouse if warehouse.table_names() else Snapshot(spark, data)


def read(spark: SparkSession, data: DataSource, table: Table) -> DataFrame:
    """Read a table from the data source."""
    return open_tables(spark, data).read(table)


def read_all(spark: SparkSession, data: DataSource, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the data source, in order."""
    return list(map(open_tables(spark, data).read, tables))


def create_scratch_warehouse(
    spark: SparkSession, data: DataSource, seeded: bool = True
) -> Warehouse:
    """Create a scratch warehouse sized for the source tables, optionally seeded with their rows."""
    source = open_tables(spark, data)
    root = new_scratch_path(spark, "warehouse")
    return Warehouse(
        spark, root, source if seeded else None, Warehouse.buckets_for(source)
    )


def largest_tenant(staging: DataFrame, registry: DataFrame | None = None) -> str | None:
    """Return the tenant with the most staged records, restricted to ``registry`` if given."""
    row_counts = count_rows_per_tenant(staging, "records")
    if registry is not None:
        row_counts = registry.select(F.col("id").alias(TENANT)).join(
            row_counts, TENANT, "left"
        )
    largest = row_counts.orderBy(F.desc_nulls_last("records"), TENANT).first()
    return largest[TENANT] if largest else None
