"""Shared fixtures for the Spark session and the exports used in end-to-end query tests."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from ledgerspark import queries
from ledgerspark.session import build_session
from ledgerspark.sources.warehouse import Warehouse
from tests.helpers import rows
from tests.odd_export import write_edge_case_export

GENERATED = "generated"


class QueryResult(NamedTuple):
    columns: list[str]
    dtypes: list[tuple[str, str]]
    rows: list[dict]


def pytest_addoption(parser):
    parser.addoption(
        "--exports",
        default=f"sf0.01,{GENERATED}",
        help=f"folders in TEST_DATA_DIR to test whole queries on; '{GENERATED}' is built here",
    )


def pytest_generate_tests(metafunc):
    if "export" in metafunc.fixturenames:
        export_names = metafunc.config.getoption("--exports").split(",")
        metafunc.parametrize("export", export_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).resolve().parents[1])
    session = build_session(
        "ledgerspark-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.executorEnv.PYTHONPATH": repo_root,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample exports")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("odd-export")
    write_edge_case_export(export_dir)
    return str(export_dir)


@pytest.fixture(scope="session")
def export(request) -> str:
    if request.param == GENERATED:
        return request.getfixturevalue("odd_export")
    return str(request.getfixturevalue("data_root") / request.param)


def _get_query_name(item: pytest.Item) -> str:
    return item.callspec.params.get("name") or item.originalname.removeprefix("test_")


@pytest.fixture(scope="session")
def query_runs(request, spark, export) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since each is mostly idle on small data."""

    def run_query(name: str) -> QueryResult:
        df = queries.get_queries_by_name()[name](spark, export)
        return QueryResult(df.columns, df.dtypes, rows(df))

    query_names = [
        _get_query_name(item)
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.fixture
def result(request, query_runs) -> QueryResult:
    """Return the query result matching the test's ``name`` parameter, or else its function name."""
    return query_runs[_get_query_name(request.node)].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse", buckets=4)
