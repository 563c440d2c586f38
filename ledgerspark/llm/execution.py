"""Execution helpers for truncating lineage, sizing tasks and joining lookup tables."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.frames import lookup_join
from ledgerspark.session import checkpoint, checkpoint_with_metrics, settings

BROADCAST_BYTES = 32 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_EAGER_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless a size is already configured.

    Spark's default is sized for narrow rows. With documents, the JVM and Python buffers would use
    several hundred megabytes of off-heap memory per core.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up the shuffle files used to compute it."""
    with settings(df.sparkSession, _EAGER_CLEANUP):
        # The setting is read when a DataFrame is created, so a new projection is needed.
        return checkpoint(df.select("*"))


def materialize_with_total(
    df: DataFrame, amount: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and sum ``amount`` in the same pass. The default gives the row count."""
    with settings(df.sparkSession, _EAGER_CLEANUP):
        checkpointed_df, (total_amount,) = checkpoint_with_metrics(
            df, F.sum(F.lit(amount))
        )
    return checkpointed_df, total_amount or 0


def total(df: DataFrame, amount: Column | str) -> int:
    """Return the sum of a column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(amount)).first()[0] or 0


def bucket_count(df: DataFrame, amount: float, bucket_size: int) -> int:
    """Return the number of buckets needed for ``amount``, at least the default parallelism."""
    return max(
        math.ceil(amount / bucket_size), df.sparkSession.sparkContext.defaultParallelism
    )


def hash_bucket(key: Column | str, buckets: Column | int) -> Column:
    """Hash ``key`` to a deterministic bucket id in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(key), buckets)


class LookupTable:
    """A materialized lookup table with one row per join key and an estimated size in bytes.

    Small tables are broadcast to avoid shuffling the wide rows they are joined to. Otherwise both
    sides are shuffled in a way that lets Spark split skewed keys.
    """

    def __init__(self, df: DataFrame, key: str, row_bytes: Column | int = 64) -> None:
        self.rows, self.size = materialize_with_total(df, row_bytes)
        self.key = key

    def join_to(self, left_df: DataFrame, how: str) -> DataFrame:
        """Join ``left_df`` with this table as the right side."""
        if self.size <= BROADCAST_BYTES:
            return left_df.join(F.broadcast(self.rows), self.key, how)
        packed_df = left_df.select(self.key, F.struct("*").alias("_row"))
        joined_df = lookup_join(packed_df, self.rows, [self.key], how)
        return joined_df.select("_row.*", *joined_df.drop(self.key, "_row").columns)


def column(table: pa.Table, name: str) -> pa.Array:
    """Return a column of a group's Arrow table as a single contiguous array."""
    return table[name].combine_chunks()
