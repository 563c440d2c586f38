"""Refresh the mart from staging, all or nothing for each tenant.

``MART_SOURCES`` has a fingerprint of the staged records that each tenant's tables were built from.
A refresh maps only the records of the tables whose fingerprint has changed. It writes the
fingerprints last, so an interrupted refresh is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import tables
from ledgerspark.feeds import ERROR, SUCCESS
from ledgerspark.functions.money import total
from ledgerspark.operators import mart_mappings as mappings
from ledgerspark.operators.frames import union_all
from ledgerspark.operators.mapping import MappedRecords, PayloadMapping
from ledgerspark.operators.merge import upsert
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.session import checkpoint, run_in_parallel
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    MART_SOURCES,
    PAYLOAD_REJECTS,
    POSITION,
    STAGING,
    TENANT,
    Table,
)

UNTOUCHED = "untouched"


@dataclass(frozen=True)
class LoadSpec:
    """How one mart table is loaded: upserted by key, or with each tenant's rows ``replaced``."""

    name: str
    table: Table
    mapping: PayloadMapping
    replaced: bool = False
    on_insert: Mapping[str, object] = field(default_factory=dict)


CATEGORY_UPSERT = LoadSpec(
    "category", tables.CATEGORIES, mappings.CATEGORY, on_insert={"ativo": True}
)
COST_CENTER_UPSERT = LoadSpec("cost center", tables.COST_CENTERS, mappings.COST_CENTER)
ACCOUNT_UPSERT = LoadSpec("account", tables.ACCOUNTS, mappings.ACCOUNT)
INSTALLMENT_REPLACE = LoadSpec(
    "installment", tables.INSTALLMENTS, mappings.INSTALLMENT, replaced=True
)
SALE_REPLACE = LoadSpec("sale", tables.SALES, mappings.SALE, replaced=True)
INSTALLMENT_UPSERT = LoadSpec(
    "upserted installment", tables.INSTALLMENTS, mappings.INSTALLMENT
)
ACCRUAL_SALE_UPSERT = LoadSpec("accrual sale", tables.SALES, mappings.ACCRUAL_SALE)

_DIMENSIONS = (CATEGORY_UPSERT, COST_CENTER_UPSERT, ACCOUNT_UPSERT)

# Fact rows are overwritten to match staging.
FULL_REFRESH = (*_DIMENSIONS, INSTALLMENT_REPLACE, SALE_REPLACE)

# Fact rows are upserted, so those missing from staging are retained.
INCREMENTAL_REFRESH = (*_DIMENSIONS, INSTALLMENT_UPSERT, ACCRUAL_SALE_UPSERT)

# For flat payloads, where installments are children of the payables and receivables.
FLAT_REFRESH = (
    LoadSpec("flat category", tables.CATEGORIES, mappings.FLAT_CATEGORY),
    COST_CENTER_UPSERT,
    LoadSpec("flat account", tables.ACCOUNTS, mappings.FLAT_ACCOUNT),
    LoadSpec("flat installment", tables.INSTALLMENTS, mappings.FLAT_INSTALLMENT),
    LoadSpec("flat sale", tables.SALES, mappings.FLAT_SALE),
)


@dataclass(frozen=True)
class MartOutcome:
    """The tenants that a refresh covered, and the subset that passed validation."""

    tenants: TenantSet
    refreshed: TenantSet

    def statuses(self) -> DataFrame:
        """Return one row per covered tenant, with ``mart`` as ``success`` or ``error``."""
        successes = self.refreshed.keys.withColumn("mart", F.lit(SUCCESS))
        return self.tenants.keys.join(successes, TENANT, "left").fillna({"mart": ERROR})


def find_rejects(
    staging: DataFrame, loads: Sequence[LoadSpec] = FULL_REFRESH
) -> DataFrame:
    """Return every staged value or key that fails validation for the given loads."""
    return union_all(load.mapping.apply(staging).rejects() for load in loads)


def refresh_mart(
    warehouse: Warehouse,
    tenants: TenantSet | None = None,
    loads: Sequence[LoadSpec] = FULL_REFRESH,
) -> MartOutcome:
    """Refresh the mart for ``tenants``, by default every tenant that has staged records.

    Staging is validated first. A tenant with any reject is skipped: its rejects go to the
    quarantine table and all its mart rows are left unchanged.
    """
    if tenants is None:
        tenants = TenantSet(warehouse.read(STAGING))
    staging = warehouse.partitions(STAGING, tenants)
    previous = tenants.keep(warehouse.partitions(MART_SOURCES, tenants).read())
    current = _compute_fingerprints(tenants, staging.read(), loads)
    stale = checkpoint(current.join(previous, previous.columns, "left_anti"))

    def get_stale_tenants(load: LoadSpec, fingerprints: DataFrame) -> TenantSet:
        return TenantSet(
            fingerprints.where(F.col("table_name") == load.table.name), saved=True
        )

    def map_stale_records(load: LoadSpec) -> MappedRecords | None:
        if stale_tenants := get_stale_tenants(load, stale):
            staged = stale_tenants.keep(staging.read(load.mapping.endpoints))
            return load.mapping.apply(staged).checkpointed()

    mapped = run_in_parallel(
        warehouse.spark, (partial(map_stale_records, load) for load in loads)
    )
    pending = [(load, records) for load, records in zip(loads, mapped) if records]
    empty_rejects = warehouse.read(PAYLOAD_REJECTS).limit(0)
    rejects = checkpoint(
        union_all([empty_rejects, *(records.rejects() for _, records in pending)])
    )
    valid_tenants = tenants.without(rejects)
    to_rebuild = checkpoint(valid_tenants.keep(stale))
    writes = [partial(warehouse.refresh, PAYLOAD_REJECTS, tenants, rejects)]
    writes += (
        partial(
            _write_mart_table,
            warehouse,
            load,
            get_stale_tenants(load, to_rebuild),
            records.rows(),
        )
        for load, records in pending
    )
    run_in_parallel(warehouse.spark, writes)
    warehouse.put(MART_SOURCES, to_rebuild)
    return MartOutcome(tenants, valid_tenants)


def upsert_table(warehouse: Warehouse, load: LoadSpec) -> None:
    """Upsert one mart table from all of staging, skipping bad records instead of their tenants."""
    if warehouse.has(MART_SOURCES):
        other_sources = warehouse.read(MART_SOURCES).where(
            F.col("table_name") != load.table.name
        )
        warehouse.replace(MART_SOURCES, other_sources)
    staged = warehouse.partitions(STAGING).read(load.mapping.endpoints)
    _write_mart_table(
        warehouse,
        load,
        TenantSet(staged),
        load.mapping.apply(staged).unambiguous().rows(),
    )


def _compute_fingerprints(
    tenants: TenantSet, staging: DataFrame, loads: Sequence[LoadSpec]
) -> DataFrame:
    """Compute the current ``MART_SOURCES`` rows from staging, without reading any payload."""
    row_hash = F.xxhash64(
        "endpoint", "id_externo", "hash_payload", "sincronizado_em", *POSITION
    )

    def build_fingerprint(load: LoadSpec) -> Column:
        combined_hash = F.bit_xor(
            F.when(F.col("endpoint").isin(*load.mapping.endpoints), row_hash)
        )
        return F.xxhash64(F.lit(load.name), combined_hash).alias(load.table.name)

    by_tenant = union_all([tenants.keep(staging), tenants.keys]).groupBy(TENANT)
    wide = by_tenant.agg(*map(build_fingerprint, loads))
    return wide.unpivot(TENANT, None, "table_name", "fingerprint")


def _write_mart_table(
    warehouse: Warehouse, load: LoadSpec, tenants: TenantSet, mapped: DataFrame
) -> None:
    df = tenants.keep(mapped)
    if not load.replaced:
        stored = tenants.keep(warehouse.partitions(load.table, tenants).read())
        df = upsert(stored, df, load.table.key, load.on_insert)
    warehouse.refresh(load.table, tenants, df)


def mart_summary(
    read_table: Callable[[Table], DataFrame], statuses: DataFrame
) -> DataFrame:
    """Return control totals per tenant: ``mart`` status, row count per table and summed amounts."""
    measures = {
        tables.CATEGORIES: ("qtd_categorias",),
        tables.COST_CENTERS: ("qtd_centros",),
        tables.ACCOUNTS: ("qtd_contas",),
        tables.INSTALLMENTS: ("qtd_parcelas", "valor_previsto", "valor_pago"),
        tables.SALES: ("qtd_vendas", "valor_total"),
    }
    dfs = [statuses.select(TENANT)]
    counts = []
    sums = []
    for table, (count_col, *amount_cols) in measures.items():
        dfs.append(
            read_table(table).selectExpr(TENANT, f"1 AS {count_col}", *amount_cols)
        )
        counts.append(F.count(count_col).alias(count_col))
        sums += [total(amount_col).alias(amount_col) for amount_col in amount_cols]
    summary = union_all(dfs).groupBy(TENANT).agg(*counts, *sums)
    return statuses.join(summary, TENANT, "right").fillna({"mart": UNTOUCHED})
