"""Mutable tables stored as plain partitioned Parquet.

Rows are partitioned by tenant hash bucket and, in some tables, by a section (subpartition) such as
the endpoint. Every write is a standard Spark write to a new folder::

    <root>/<table>/write=<number>-of-<buckets>/part=<partition>/    full write
    <root>/<table>/write=<number>/part=<partition>/                 partial write

Readers load each partition from the latest completed write that contains it. Files are never
overwritten or deleted, so running queries and retried tasks can always find them.

There are no transactions. A table must have one writer at a time, and a job that updates several
tables orders its writes so that it is safe to rerun after an interruption at any point.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerspark.functions.documents import allow_duplicate_json_keys
from ledgerspark.operators.frames import union_all
from ledgerspark.operators.tenancy import KeySet, TenantSet, find_changed_tenants
from ledgerspark.session import checkpoint, run_in_parallel
from ledgerspark.sources.files import Folder
from ledgerspark.sources.snapshot import TableSource
from ledgerspark.tables import REGISTRY, STAGING, TENANT, Table

DEFAULT_BUCKETS = 64
# Ids and digests are hex strings, which Snappy cannot compress.
COMPRESSION = "zstd"

_MIN_BUCKETS = 4
_FULL_WRITE_MARKER = "-of-"
# Output partition of a row that is already in its write task and needs no further shuffle.
_PARTITION_COLUMN = "_placed"
_SMALL_PARTITION_BYTES = 2**18
_TARGET_FILE_BYTES = 2**24
_MAX_EXTRA_FILES = 4


class Warehouse:
    """A folder of tables. An unwritten table is read from ``seed`` if available, or else is empty.

    Full writes use the given number of ``buckets``. If omitted, a table keeps its current bucket
    count, and a new table derives its count from the seed's size or the registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: TableSource | None = None,
        buckets: int | None = None,
    ) -> None:
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.seed = seed
        self._buckets = buckets or (seed and self.buckets_for(seed))

    @staticmethod
    def buckets_for(source: TableSource) -> int:
        """Choose a bucket count for a source: about 90 for 1 GB of staging, 9,000 for 10 TB.

        More buckets mean more files, while larger buckets mean more data to rewrite per tenant, so
        bucket count and bucket size both scale with the square root of the data size.
        """
        return max(math.isqrt(source.size(STAGING) // 2**17), _MIN_BUCKETS)

    def table_names(self) -> list[str]:
        """List the tables that have been written."""
        markers = self.folder.find(f"*/write=*{_FULL_WRITE_MARKER}*/_SUCCESS")
        return sorted({marker.partition("/")[0] for marker in markers})

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or exists in the seed."""
        return bool(
            self._current_writes(table.name) or self.seed and self.seed.has(table)
        )

    def size(self, table: Table) -> int:
        """Return the size in bytes of the table's current partitions, excluding seed data."""
        return sum(map(self.folder.size, self.partitions(table).folders()))

    def read(self, table: Table, tenant: str | None = None) -> DataFrame:
        """Read the current table. With ``tenant``, prune to its bucket and filter to its rows."""
        return table.of_tenant(self.partitions(table).of_tenant(tenant).read(), tenant)

    def partitions(self, table: Table, keys: KeySet | None = None) -> Partitions:
        """Select the partitions that ``keys`` map to, or the whole table if ``keys`` is omitted.

        Keys without the table's section column select every section of their buckets. An unwritten
        table has no partitions yet, so it is selected in full.
        """
        all_partitions = Partitions(self, table, self._current_writes(table.name))
        if keys is None or not all_partitions.writes:
            return all_partitions
        return replace(
            all_partitions,
            chosen=keys.image(
                _partition_sql(table, all_partitions.buckets, keys.columns)
            ),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire contents of a table with ``df``."""
        self.partitions(table).replace(df)

    def rewrite(self, *tables: Table) -> None:
        """Rewrite tables in full, to copy them from the seed or change their bucket count."""
        run_in_parallel(
            self.spark, (partial(self.replace, t, self.read(t)) for t in tables)
        )

    def put(
        self, table: Table, df: DataFrame, key_columns: Collection[str] = ()
    ) -> None:
        """Upsert ``df``, replacing any existing rows with the same key."""
        if not self.has(table):
            return self.replace(table, df)
        df, keys = KeySet.along_with(table.conform(df), key_columns or table.key)
        self.swap(table, keys, df)

    def swap(self, table: Table, keys: KeySet, df: DataFrame) -> None:
        """Replace all rows matching ``keys`` with ``df``, whose rows must also match ``keys``."""
        if keys:
            self.partitions(table, keys).swap(keys, df)

    def refresh(self, table: Table, tenants: TenantSet, df: DataFrame) -> None:
        """Replace the tenants' rows as ``swap`` does, skipping tenants whose rows are unchanged."""
        partitions = self.partitions(table, tenants)
        if partitions.writes:
            df = checkpoint(table.conform(df))
            tenants = find_changed_tenants(tenants.keep(partitions.read()), df)
            df = tenants.keep(df)
        self.swap(table, tenants, df)

    def unused_folders(self) -> list[str]:
        """List the folders superseded by later writes, for a retention job to delete.

        They include the rows of purged tenants, and are safe to delete once all jobs that started
        earlier have finished. Deleting them also keeps a table's directory listing short.
        """
        unused = []
        for name in self.table_names():
            current_writes = self._current_writes(name)
            in_use = set(
                _latest_partition_folders(self.folder, current_writes).values()
            )
            required_writes = {
                current_writes[0],
                *(folder.rpartition("/")[0] for folder in in_use),
            }
            for write in self.folder.find(f"{name}/write=*"):
                if write in required_writes:
                    unused += sorted(set(self.folder.find(f"{write}/part=*")) - in_use)
                elif write < current_writes[-1]:
                    unused.append(write)
        return [f"{self.root}/{folder}" for folder in unused]

    def bucket_count(self, table: Table) -> int:
        """Return the bucket count to use for a full write of the table."""
        if self._buckets:
            return self._buckets
        writes = self._current_writes(table.name) or self._current_writes(REGISTRY.name)
        return _parse_bucket_count(writes) if writes else DEFAULT_BUCKETS

    def _current_writes(self, table_name: str) -> list[str]:
        """Return the latest completed full write and all completed writes after it."""
        markers = self.folder.find(f"{table_name}/write=*/_SUCCESS")
        writes = [marker.removesuffix("/_SUCCESS") for marker in markers]
        full_write_indices = [
            index for index, write in enumerate(writes) if _FULL_WRITE_MARKER in write
        ]
        return writes[full_write_indices[-1] :] if full_write_indices else []


@dataclass(frozen=True)
class Partitions:
    """A selection of a table's partitions or buckets; the whole table if ``chosen`` is None."""

    warehouse: Warehouse
    table: Table
    writes: list[str]
    chosen: frozenset[str] | None = None

    @property
    def buckets(self) -> int:
        return _parse_bucket_count(self.writes)

    def of_tenant(self, tenant: str | None) -> Partitions:
        """Prune to the tenant's bucket, if a tenant is given and the table is bucketed by tenant."""
        if (
            tenant is None
            or not self.writes
            or self.table.bucket_by not in (TENANT, "id")
        ):
            return self
        return replace(
            self, chosen=frozenset({str(zlib.crc32(tenant.encode()) % self.buckets)})
        )

    def folders(self, sections: Collection[str] | None = None) -> list[str]:
        """List the folders of these partitions, optionally limited to ``sections``."""
        selected = []
        for name, folder in _latest_partition_folders(
            self.warehouse.folder, self.writes
        ).items():
            bucket, _, section = name.partition("-")
            is_selected = (
                self.chosen is None or name in self.chosen or bucket in self.chosen
            )
            if is_selected and (sections is None or section in sections):
                selected.append(folder)
        return selected

    def read(self, sections: Collection[str] | None = None) -> DataFrame:
        """Read all rows in these partitions, without filtering by tenant."""
        return self._read(self.folders(sections))

    def _read(self, folders: list[str]) -> DataFrame:
        warehouse, table = self.warehouse, self.table
        if folders:
            reader = warehouse.spark.read.schema(table.ddl).option(
                "recursiveFileLookup", "true"
            )
            return reader.parquet(*(f"{warehouse.root}/{folder}" for folder in folders))
        if not self.writes and warehouse.seed and warehouse.seed.has(table):
            return warehouse.seed.read(table)
        return table.conform(warehouse.spark.range(0).select()).limit(0)

    def swap(self, keys: KeySet, df: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``df``."""
        copy_folders, shuffle_folders = self._by_layout(keys)
        to_shuffle = union_all(
            [keys.drop(self._read(shuffle_folders)), self.table.conform(df)]
        )
        self._replace_beside(copy_folders, keys, self._rebalanced(to_shuffle))

    def merge(
        self,
        affected_keys: KeySet,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> None:
        """Merge ``changes`` for ``affected_keys`` in the same shuffle that partitions the output.

        ``merge_fn`` receives the union of existing rows and changes, and a window partitioned by
        key. It returns the rows to keep, with all their columns. The shuffle range-partitions by
        key, so a large tenant is split across many tasks.
        """
        copy_folders, shuffle_folders = self._by_layout(affected_keys)
        existing = self._read(shuffle_folders)
        if copy_folders:
            existing = existing.unionByName(
                affected_keys.keep(self._read(copy_folders))
            )
        merge_key = (_PARTITION_COLUMN, *self.table.key)
        combined = self._labelled(union_all([existing, changes])).repartitionByRange(
            *merge_key
        )
        merged = merge_fn(combined, Window.partitionBy(*merge_key))
        self._replace_beside(
            copy_folders,
            affected_keys,
            merged.select(*self.table.columns, _PARTITION_COLUMN),
        )

    def _by_layout(self, keys: KeySet) -> tuple[list[str], list[str]]:
        """Split folders into those whose rows outside ``keys`` skip the shuffle, and the rest.

        Copied rows and new rows are written to separate files. A partition that is small, or has
        too many files for its size, is therefore shuffled in full to compact it.
        """
        copy_folders, shuffle_folders = [], []
        for folder in self.folders():
            size, num_files = self.warehouse.folder.size_and_files(folder)
            has_few_files = num_files <= _MAX_EXTRA_FILES + size // _TARGET_FILE_BYTES
            skip_shuffle = (
                keys.is_broadcast and has_few_files and size >= _SMALL_PARTITION_BYTES
            )
            (copy_folders if skip_shuffle else shuffle_folders).append(folder)
        return copy_folders, shuffle_folders

    def _replace_beside(
        self, copy_folders: list[str], keys: KeySet, partitioned: DataFrame
    ) -> None:
        if copy_folders:
            partitioned = partitioned.unionByName(
                self._labelled(keys.drop(self._read(copy_folders)))
            )
        self.replace(partitioned)

    @property
    def _next_buckets(self) -> int:
        return (
            self.warehouse.bucket_count(self.table)
            if self.chosen is None
            else self.buckets
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        partition_expr = _partition_sql(
            self.table, self._next_buckets, self.table.columns
        )
        return df.withColumn(_PARTITION_COLUMN, F.expr(partition_expr))

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return self._labelled(self.table.conform(df)).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of these partitions with ``df``."""
        root, table = self.warehouse.folder, self.table
        prior_writes = root.find(f"{table.name}/write=*")
        write_no = (
            int(prior_writes[-1].partition("=")[2].partition(_FULL_WRITE_MARKER)[0]) + 1
            if prior_writes
            else 1
        )
        write_path = f"{table.name}/write={write_no:09}"
        if self.chosen is None:
            write_path += f"{_FULL_WRITE_MARKER}{self._next_buckets}"
        else:
            # Pre-create the folders, since Spark writes none for a partition that is now empty.
            for folder in self.folders():
                root.make(f"{write_path}/{folder.rpartition('/')[2]}")
        partitioned = df if _PARTITION_COLUMN in df.columns else self._rebalanced(df)
        (
            partitioned.withColumnRenamed(_PARTITION_COLUMN, "part")
            .withColumns(table.filled_in())
            .sortWithinPartitions("part", *(table.sort_by or table.key))
            .write.partitionBy("part")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                f"{root.path}/{write_path}", mode="append", compression=COMPRESSION
            )
        )


def _partition_sql(table: Table, buckets: int, columns: Collection[str]) -> str:
    """Build the SQL for a row's partition, or just its bucket if the section column is missing."""
    bucket_column = table.bucket_by if table.bucket_by in columns else TENANT
    bucket_expr = (
        f"string(crc32(binary(coalesce(string({bucket_column}), ''))) % {buckets})"
    )
    if table.sections and table.sections.column in columns:
        return f"concat_ws('-', {bucket_expr}, string({table.sections.sql}))"
    return bucket_expr


def _parse_bucket_count(writes: list[str]) -> int:
    return int(writes[0].partition(_FULL_WRITE_MARKER)[2])


def _latest_partition_folders(root: Folder, writes: list[str]) -> dict[str, str]:
    folders = (folder for write in writes for folder in root.find(f"{write}/part=*"))
    return {folder.rpartition("=")[2]: folder for folder in folders}
