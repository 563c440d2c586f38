"""Publish the mart to the catalog, so that BI tools can query it in SQL."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import run_in_parallel
from ledgerspark.sinks.views import INCOME_VIEW, income_view, ledger_views
from ledgerspark.sources.files import Folder
from ledgerspark.sources.warehouse import DEFAULT_BUCKETS
from ledgerspark.tables import CATEGORIES, INSTALLMENTS, TENANT, Table


def publish_mart(
    spark: SparkSession,
    mart: Mapping[Table, DataFrame],
    output_dir: str,
    database: str = "mart",
    as_of: date | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Publish the given mart tables and every view whose source tables are among them.

    The tables are bucketed and sorted by tenant, so a single-tenant query scans only one bucket.
    Each version is written to a new location under ``output_dir`` before the catalog is updated,
    so running queries finish on the old files. The tables stay available, except briefly when a
    change in ``buckets`` requires recreating them.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"not a database name: {database!r}")
    output_dir, version_id = Folder(spark, output_dir).qualified(), uuid.uuid4().hex
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(output_dir)}"
    )
    names = {table: f"{database}.{table.name}" for table in mart}
    locations = {
        table: f"{output_dir}/edition-{version_id}/{table.name}" for table in mart
    }

    def write_table(table: Table) -> None:
        _write_buckets(
            table,
            mart[table],
            buckets,
            f"{names[table]}_{version_id}",
            locations[table],
        )

    run_in_parallel(spark, (partial(write_table, table) for table in mart))
    for table in mart:
        _create_external_table(spark, names[table], table, buckets, locations[table])

    views = ledger_views(names[INSTALLMENTS], as_of) if INSTALLMENTS in mart else {}
    if views and CATEGORIES in mart:
        views[INCOME_VIEW] = income_view(names[INSTALLMENTS], names[CATEGORIES])
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")


def _write_buckets(
    table: Table, df: DataFrame, buckets: int, temp_table: str, location: str
) -> None:
    """Write bucketed Parquet files through a temporary external table.

    Spark supports bucketing only for named tables. Dropping an external table keeps its files.
    """
    (
        table.conform(df)
        .withColumn("_bucket", F.pmod(F.hash(TENANT), buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.bucketBy(buckets, TENANT)
        .sortBy(*table.key)
        .saveAsTable(temp_table, "parquet", path=location)
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table}")


def _create_external_table(
    spark: SparkSession, name: str, table: Table, buckets: int, location: str
) -> None:
    bucket_clause = f"INTO {buckets} BUCKETS"
    if spark.catalog.tableExists(name):
        if bucket_clause in spark.sql(f"SHOW CREATE TABLE {name}").first()[0]:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(location)}"
            )
            return
        _drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) USING parquet CLUSTERED BY ({TENANT}) "
        f"SORTED BY ({', '.join(table.key)}) {bucket_clause} LOCATION {_sql_string_literal(location)}"
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} was not published from here, and dropping it would delete data"
        )
    spark.sql(f"DROP TABLE {name}")


def _sql_string_literal(value: str) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
