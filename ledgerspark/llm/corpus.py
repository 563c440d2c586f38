"""Shared helpers for operators that work on a DataFrame of documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.execution import LookupTable, use_small_batches

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` per key.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").count():
        return df
    packed_df = df.select(key, order_by, F.struct("*").alias("_row"))
    max_row = F.max_by("_row", F.struct(order_by, F.to_json("_row")))
    return packed_df.groupBy(key).agg(max_row.alias("_row")).select("_row.*")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty. Assumes unique ids."""
    use_small_batches(docs_df.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def without(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id`` to drop the documents listed in ``rejected_df``."""
    df = LookupTable(rejected_df.select("doc_id"), "doc_id", 32).join_to(
        docs_df, "left_anti"
    )
    return _align_columns(docs_df, df)


def apply_text_edits(
    docs_df: DataFrame, edits_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text, edits)`` for documents with a row in ``edits_df``.

    ``edits_df`` must have a ``doc_id`` column and an ``edits`` array column.
    """
    temp_col = f"edits_{uuid.uuid4().hex}"
    joined_df = attach_edits(docs_df, edits_df, temp_col)
    text, edits = F.col("text"), F.col(temp_col)
    edited_text = F.when(edits.isNull(), text).otherwise(edit_fn(text, edits))
    return _align_columns(docs_df, joined_df.withColumn("text", edited_text))


def attach_edits(docs_df: DataFrame, edits_df: DataFrame, name: str) -> DataFrame:
    """Left-join each document's ``edits`` array as column ``name``, null if unmatched."""
    df = edits_df.select("doc_id", F.col("edits").alias(name))
    return LookupTable(df, "doc_id", 64 + 32 * F.size(name).cast("long")).join_to(
        docs_df, "left"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _align_columns(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in reference_df.columns)
    )
