"""Skew-resistant top-N, row numbering and streak detection (gaps and islands).

A plain window sorts each group in one task, and one tenant can hold a large part of a table. The
operators here give the same results without shuffling a large group into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerspark.operators.frames import union_all
from ledgerspark.session import checkpoint

Order = Sequence[Column | str]

_ROWS_PER_GROUP = 250_000
_TOP_N_SALT_BUCKETS = 512


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 as ``row_no``.

    Spark applies a small limit inside every task before the shuffle, so each task shuffles at most
    ``limit`` rows per group. If the limit is too large for that optimization, or there are so many
    shuffle partitions that groups would still be large, a salted first pass reduces each group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("row_no", row_number).where(
            F.col("row_no") <= limit
        )

    get_conf = df.sparkSession.conf.get
    can_push_down = limit <= int(
        get_conf("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not can_push_down
        or limit * int(get_conf("spark.sql.shuffle.partitions")) > _ROWS_PER_GROUP
    ):
        salted = df.withColumn("_salt", F.spark_partition_id() % _TOP_N_SALT_BUCKETS)
        df = take_top_n(salted, *group_by, "_salt").drop("_salt")
    return take_top_n(df, *group_by)


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Number each group's rows from 1 as ``row_no``; with no group columns, number all rows.

    Rows are numbered within each range partition, then offset by the group's row count in earlier
    partitions. Group columns must not be null.
    """
    partition_cols = [*group_by, "_slice"]
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    numbered = checkpoint(
        _slice(df, group_by, order_by).withColumn("_place", local_row_number)
    )
    preceding_count = F.sum("count").over(_cumulative_slice_window(group_by)) - F.col(
        "count"
    )
    # Only a partition's first group can need an offset, so there is at most one per partition.
    offsets = (
        numbered.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, preceding_count.alias("_shift"))
        .where("_shift > 0")
    )
    row_number = F.col("_place") + F.zeroifnull("_shift")
    with_offsets = numbered.join(F.broadcast(offsets), partition_cols, "left")
    return with_offsets.select(*df.columns, row_number.alias("row_no"))


def collapse_streaks(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    from_first: Sequence[str] = (),
    from_last: Sequence[str] = (),
) -> DataFrame:
    """Collapse each group's consecutive rows with the same ``value_col`` into one row.

    The result has the group columns, a 1-based ``stretch_no``, the value, and ``length``. ``first``
    and ``last`` hold the order columns of the streak's first and last rows, plus ``from_first`` and
    ``from_last`` respectively. ``next`` holds the order columns of the following row, if any. The
    order must be unique within a group, and neither the group columns nor the value may be null.
    """
    partition_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    value_changed = (
        ~F.lag(value_col).over(partition_window).eqNullSafe(F.col(value_col))
    )
    segments = checkpoint(
        _slice(df, group_by, order_by)
        .withColumn("_changes", value_changed.cast("int"))
        .withColumn("_piece", F.sum("_changes").over(partition_window))
        .groupBy(*group_by, "_slice", "_piece", value_col)
        .agg(
            F.count("*").alias("length"),
            F.min(F.struct(*order_by, *from_first)).alias("first"),
            F.max(F.struct(*order_by, *from_last)).alias("last"),
        )
    )
    numbered = _assign_streak_numbers(segments, group_by, value_col)
    next_starts = numbered.where(F.col("stretch_no") > 1).select(
        *group_by,
        (F.col("stretch_no") - 1).alias("stretch_no"),
        F.struct(*(f"first.{column}" for column in order_by)).alias("next"),
    )
    return (
        union_all([numbered, next_starts])
        .groupBy(*group_by, "stretch_no")
        .agg(
            F.max(value_col).alias(value_col),
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("next").alias("next"),
        )
    )


def _assign_streak_numbers(
    segments: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Number streaks across partitions, so that all segments of a streak share one number."""
    boundaries = segments.groupBy(*group_by, "_slice").agg(
        F.max("_piece").alias("pieces"),
        F.min_by(value_col, "_piece").alias("opening"),
        F.max_by(value_col, "_piece").alias("closing"),
    )
    window = _cumulative_slice_window(group_by)
    continues_streak = F.lag("closing").over(window).eqNullSafe(F.col("opening"))
    # Only a partition's first group can need an offset, so there is at most one per partition.
    offsets = (
        boundaries.withColumn("started", F.col("pieces") - continues_streak.cast("int"))
        .select(
            *group_by,
            "_slice",
            (F.sum("started").over(window) - F.col("pieces")).alias("_shift"),
        )
        .where(F.col("_shift") != 0)
    )
    return (
        segments.join(F.broadcast(offsets), [*group_by, "_slice"], "left")
        .withColumn("stretch_no", F.col("_piece") + F.coalesce("_shift", F.lit(0)))
        .drop("_slice", "_piece", "_shift")
    )


def _slice(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition the rows evenly, so that a large group spans many partitions.

    Range boundaries are sampled and differ between evaluations: checkpoint before reading twice.
    """
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _cumulative_slice_window(group_by: Sequence[str]) -> WindowSpec:
    """Return a cumulative window over each group's few summary rows, one per partition."""
    return Window.partitionBy(*group_by).orderBy("_slice")
