"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import WORD_PATTERN
from ledgerspark.llm.jaccard_join import drop_near_duplicates
from ledgerspark.llm.line_dedup import drop_duplicate_lines
from ledgerspark.llm.quality import drop_low_quality
from ledgerspark.llm.queries import read_table, build_training_pieces
from ledgerspark.llm.substring_dedup import drop_duplicate_passages
from ledgerspark.session import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers within their group."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence."""
    return _drop_empty_and_update_length(drop_duplicate_lines(docs))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on five-word shingles, keeping the first."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return _drop_empty_and_update_length(drop_duplicate_passages(docs, window=100))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences of 2,048 tokens."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    df = read_table(spark, sf_dir)
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
    return df


def _drop_empty_and_update_length(docs: DataFrame) -> DataFrame:
    """Drop documents with no remaining words and recompute ``n_chars``."""
    return docs.where(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
