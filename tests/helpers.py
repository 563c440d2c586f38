"""Helpers for building test DataFrames, comparing rows and inspecting query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerspark.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(table: Table, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema.

    Omitted columns are null. Decimal values may be given as ints or strings.
    """
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    decimal_columns = [
        name for name, dtype in table.columns.items() if dtype.startswith("decimal")
    ]
    typed_records = [
        {
            **record,
            **{
                c: Decimal(record[c])
                for c in decimal_columns
                if record.get(c) is not None
            },
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def make_dataframe(
    spark: SparkSession, table: Table, records: Iterable[Mapping], **shared
) -> DataFrame:
    """Build a DataFrame with ``table``'s schema, using ``shared`` as default column values."""
    return spark.createDataFrame(
        make_arrow_table(table, ({**shared, **r} for r in records))
    )


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    row_tuples = (tuple(row.values()) for row in rows(df.select(*columns or ["*"])))
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], inputs: Iterable
) -> list:
    """Evaluate a column expression on each input string and return the results in order."""
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(list(inputs), pa.string())})
    )
    return input_df.select(expression(input_df.text)).toArrow().column(0).to_pylist()


def _normalize_row(row: Mapping) -> tuple:
    return tuple(
        (name, f"{value + 0.0:.10g}" if isinstance(value, float) else value)
        for name, value in sorted(row.items())
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Floats are compared to ten significant digits.
    """
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not extra and not missing, (
        f"{len(extra)} surplus, such as {extra[:2]}\n"
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Run the query and count shuffled rows, optionally only in exchanges containing ``column``."""

    def count_subtree_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree_rows(node.plan())
        children = node.children()
        count = sum(
            count_subtree_rows(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    return count_subtree_rows(df._jdf.queryExecution().executedPlan().executedPlan())
