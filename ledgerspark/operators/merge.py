"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ordering import top_per_group


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by the ``order_by`` columns.

    Each task keeps one row per key before the shuffle, so heavily duplicated keys are cheap.
    """
    return top_per_group(df, key, [F.desc(column) for column in order_by], 1).drop(
        "row_no"
    )


def full_outer_join_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, packing each side's other columns into ``old`` and ``new``.

    A side's struct is null if it lacks the key, which distinguishes it from an all-null row.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column not in key]
        return df.select(*key, F.struct(*value_columns).alias(name))

    return pack_values(target, "old").join(
        pack_values(source, "new"), list(key), "full_outer"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_insert: Mapping[str, object] | None = None,
) -> DataFrame:
    """Merge ``source``, which must have one row per key, into ``target``. No rows are deleted.

    Columns present in ``source`` overwrite the target values, even with null. Other columns keep
    their target value; in inserted rows they take their value from ``on_insert``, or null.
    """
    defaults = on_insert or {}
    source_columns = set(source.columns)

    def merge_column(column: str) -> Column:
        if column in key:
            return F.col(column)
        if column in source_columns:
            return F.expr(f"IF(new IS NULL, old.{column}, new.{column}) AS {column}")
        default = F.when(F.col("old").isNull(), F.lit(defaults.get(column)))
        return default.otherwise(F.col(f"old.{column}")).alias(column)

    return full_outer_join_by_key(target, source, key).select(
        *map(merge_column, target.columns)
    )
