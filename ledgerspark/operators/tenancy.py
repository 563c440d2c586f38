"""Filter tables by a set of tenants or other keys."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.frames import lookup_join
from ledgerspark.session import checkpoint_with_metrics
from ledgerspark.tables import TENANT

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 96


class KeySet:
    """A snapshot of the distinct, non-null rows of ``keys``, taken at construction.

    A job filters many large tables by the same set, so the set is checkpointed and measured once.
    Pass ``saved=True`` if the keys are already checkpointed, distinct and non-null. Up to
    ``broadcast_limit`` bytes the set is broadcast, which avoids shuffling those tables. A larger
    set uses a regular join, and adaptive query execution splits skewed partitions.
    """

    def __init__(
        self,
        keys: DataFrame,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        saved: bool = False,
    ) -> None:
        self.keys, self.columns = keys, keys.columns
        self._broadcast_limit = broadcast_limit
        self._images: dict[str, frozenset] = {}
        if not saved:
            distinct = keys.dropna().distinct()
            self.keys, self._size = checkpoint_with_metrics(
                distinct, *_count_and_bytes(self.columns)
            )

    @staticmethod
    def along_with(
        df: DataFrame, key_cols: Collection[str]
    ) -> tuple[DataFrame, KeySet]:
        """Checkpoint ``df`` and build its key set in a single pass. The keys must be unique."""
        checkpointed, size = checkpoint_with_metrics(df, *_count_and_bytes(key_cols))
        key_set = KeySet(checkpointed.select(*key_cols), saved=True)
        key_set._size = size
        return checkpointed, key_set

    @cached_property
    def _size(self) -> tuple[int, int]:
        return self.keys.agg(*_count_and_bytes(self.columns)).first()

    def __len__(self) -> int:
        return self._size[0]

    @property
    def is_broadcast(self) -> bool:
        """Whether the set is small enough to broadcast, so filtering by it needs no shuffle."""
        return self._size[1] <= self._broadcast_limit

    def image(self, sql: str) -> frozenset:
        """Collect the distinct values of a low-cardinality key expression, such as a bucket."""
        if sql not in self._images:
            self._images[sql] = frozenset(
                self.keys.agg(F.collect_set(F.expr(sql))).first()[0]
            )
        return self._images[sql]

    def keep(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose key is in this set. ``columns`` overrides the join key names."""
        return self._filter(df, list(columns or self.columns), "left_semi")

    def drop(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose key is not in this set."""
        return (
            self._filter(df, list(columns or self.columns), "left_anti") if self else df
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply ``keep`` if it needs no shuffle; otherwise return ``df`` unfiltered."""
        return self.keep(df) if self.is_broadcast else df

    def _filter(self, df: DataFrame, on: list[str], how: str) -> DataFrame:
        keys_df = self.keys.toDF(*on)
        if self.is_broadcast:
            return df.join(F.broadcast(keys_df), on, how)
        return lookup_join(df, keys_df, on, how)


class TenantSet(KeySet):
    """The distinct tenant ids in a DataFrame."""

    def __init__(
        self,
        df: DataFrame,
        column: str = TENANT,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        saved: bool = False,
    ) -> None:
        super().__init__(df.select(F.col(column).alias(TENANT)), broadcast_limit, saved)

    def without(self, df: DataFrame) -> TenantSet:
        """Return a new set that excludes the tenants in ``df``."""
        remaining = self.keys.join(df.select(TENANT).distinct(), TENANT, "left_anti")
        return TenantSet(remaining, broadcast_limit=self._broadcast_limit)


def _count_and_bytes(key_cols: Collection[str]) -> tuple[Column, Column]:
    entry_bytes = F.octet_length(F.concat_ws("", *key_cols)) + _BYTES_PER_ENTRY
    return F.count("*"), F.coalesce(F.sum(entry_bytes), F.lit(0))


def count_rows_per_tenant(df: DataFrame, name: str, column: str = TENANT) -> DataFrame:
    """Return one row per tenant, with its row count aliased as ``name``."""
    return df.groupBy(F.col(column).alias(TENANT)).agg(F.count("*").alias(name))


def find_changed_tenants(left: DataFrame, right: DataFrame) -> TenantSet:
    """Find tenants whose rows differ between two tables of the same schema, by summed row hashes."""
    # The hash skips nulls, so without the flags a value could move to the next column unnoticed.
    row_hash = F.xxhash64(*right.columns, *map(F.isnull, right.columns)).cast(
        "decimal(20,0)"
    )
    signed = left.select(TENANT, row_hash.alias("digest")).union(
        right.select(TENANT, -row_hash)
    )
    return TenantSet(
        signed.groupBy(TENANT).agg(F.sum("digest").alias("gap")).where("gap != 0")
    )
