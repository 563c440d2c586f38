"""Read-only table exports, with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.documents import allow_duplicate_json_keys
from ledgerspark.sources.files import Folder
from ledgerspark.tables import Table


class TableSource(Protocol):
    """Interface for reading tables from a ``Snapshot`` or a warehouse."""

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    def size(self, table: Table) -> int:
        """Return the table's size on disk in bytes."""

    def read(self, table: Table, tenant: str | None = None) -> DataFrame:
        """Read the table, optionally filtered to one tenant."""


@dataclass(frozen=True)
class SingleTenantSource:
    """Filters a source's tables to a single tenant, scoping any report to that tenant."""

    tables: TableSource
    tenant: str

    def has(self, table: Table) -> bool:
        return self.tables.has(table)

    def size(self, table: Table) -> int:
        return self.tables.size(table)

    def read(self, table: Table, tenant: str | None = None) -> DataFrame:
        return table.of_tenant(self.tables.read(table, self.tenant), tenant)


class Snapshot:
    """Reads exported tables with their declared schemas.

    Columns missing from an export, such as the staging content hash, are read as null.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self._folder = Folder(spark, folder)

    def has(self, table: Table) -> bool:
        return self._folder.has(f"{table.name}.parquet")

    def size(self, table: Table) -> int:
        return self._folder.size(f"{table.name}.parquet")

    def read(self, table: Table, tenant: str | None = None) -> DataFrame:
        """Read the table, optionally filtered to one tenant."""
        path = f"{self._folder.path}/{table.name}.parquet"
        return table.of_tenant(self.spark.read.schema(table.ddl).parquet(path), tenant)
