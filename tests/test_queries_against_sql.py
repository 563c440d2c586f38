"""Compare each query that has a reference SQL statement with that statement's DuckDB result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from ledgerspark.queries.statements import load_statements
from tests.helpers import assert_same_rows

STATEMENTS = load_statements()
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


@pytest.fixture(scope="session")
def database(export):
    with duckdb.connect() as connection:
        for path in Path(export).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result, database, name):
    expected = database.sql(STATEMENTS[name])
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(
        result.rows, (dict(zip(result.columns, row)) for row in expected.fetchall())
    )
