"""Mergeable quantile sketches as tables of logarithmic buckets (DDSketch; Masson et al., 2019).

A sketch consists of one group's (``bucket``, ``n``) rows, a few hundred regardless of input size.
Sketches merge by summing their counts, and quantile estimates have a relative error of at most
``RELATIVE_ACCURACY``. The algorithm is deterministic, so results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``value_col`` per group, skipping nulls and treating negatives as zero."""
    exponent = F.ceil(F.ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = F.when(F.col(value_col) > 0, exponent).otherwise(_ZERO_BUCKET)
    non_null_df = df.where(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*by, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches from subgroups or multiple batches into one sketch per group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one column per named quantile."""
    window = Window.partitionBy(*by)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *estimates)
    )
