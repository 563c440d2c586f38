"""Apply batches of requests to the tenant registry.

Each job records its decisions in ``REQUEST_OUTCOMES``, applies them, then marks them as applied.
Already applied requests are skipped and recorded decisions are reused, so a batch takes effect
exactly once, even if it is redelivered or retried after a partial failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import registry as rules
from ledgerspark.operators.merge import latest_per_key, upsert
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.session import checkpoint, run_in_parallel
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    DERIVED_TENANT_TABLES,
    REGISTRY,
    REQUEST_OUTCOMES,
    TENANT,
    TENANT_TABLES,
    Table,
)


def create_tenants(
    warehouse: Warehouse, requests: DataFrame, now: datetime
) -> DataFrame:
    """Register new tenants and return the requests with their outcomes and new tenant IDs."""
    is_created = F.col("outcome") == rules.CREATED

    def decide(pending: DataFrame, registry: DataFrame) -> DataFrame:
        decisions = rules.evaluate_create_requests(pending, registry)
        return decisions.withColumn(TENANT, F.when(is_created, F.expr("uuid()")))

    with _process_pending_requests(warehouse, requests, decide, now) as decisions:
        new_tenants = decisions.where(is_created).select(
            F.col(TENANT).alias("id"),
            *rules.editable_fields(),
            F.lit(True).alias("ativo"),
            F.lit(now).alias("criado_em"),
            F.lit(now).alias("atualizado_em"),
        )
        warehouse.put(
            REGISTRY, new_tenants.join(warehouse.read(REGISTRY), "id", "left_anti")
        )
    return decisions


def update_tenants(
    warehouse: Warehouse, requests: DataFrame, now: datetime
) -> DataFrame:
    """Apply each tenant's latest accepted update and return the requests with their outcomes."""
    with _process_pending_requests(
        warehouse, requests, rules.decide_updates, now
    ) as decisions:
        updates = latest_per_key(
            _filter_accepted(decisions), [TENANT], rules.REQUEST_ORDER
        ).select(
            F.col(TENANT).alias("id"),
            *rules.editable_fields(),
            F.lit(now).alias("atualizado_em"),
        )
        partitions = warehouse.partitions(
            REGISTRY, TenantSet(_filter_accepted(decisions))
        )
        existing = partitions.read()
        partitions.replace(
            upsert(existing, updates.join(existing, "id", "left_semi"), REGISTRY.key)
        )
    return decisions


def deactivate_tenants(
    warehouse: Warehouse, requests: DataFrame, now: datetime
) -> DataFrame:
    """Disable syncing for tenants, retaining their data. Returns the requests with outcomes."""
    decide = partial(rules.decide_removals, action="deactivate")
    with _process_pending_requests(warehouse, requests, decide, now) as decisions:
        update_registry(
            warehouse, TenantSet(_filter_accepted(decisions)), now, ativo=False
        )
    return decisions


def purge_tenants(
    warehouse: Warehouse, requests: DataFrame, now: datetime
) -> DataFrame:
    """Delete tenants from every table, the registry last. Returns the requests with outcomes."""
    decide = partial(rules.decide_removals, action="purge")
    with _process_pending_requests(warehouse, requests, decide, now) as decisions:
        if tenants := TenantSet(_filter_accepted(decisions)):
            tables = filter(warehouse.has, (*TENANT_TABLES, *DERIVED_TENANT_TABLES))
            run_in_parallel(
                warehouse.spark,
                (partial(_delete_tenant_rows, warehouse, t, tenants) for t in tables),
            )
            _delete_tenant_rows(warehouse, REGISTRY, tenants)
    return decisions


def update_registry(
    warehouse: Warehouse, tenants: TenantSet, now: datetime, **values: object
) -> None:
    """Set ``values`` on the given tenants' registry rows, with ``now`` as the update timestamp."""
    if tenants:
        partitions = warehouse.partitions(REGISTRY, tenants)
        partitions.replace(
            rules.set_columns(partitions.read(), tenants, atualizado_em=now, **values)
        )


def _delete_tenant_rows(warehouse: Warehouse, table: Table, tenants: TenantSet) -> None:
    partitions = warehouse.partitions(table, tenants)
    partitions.replace(tenants.drop(partitions.read(), table.bucket_by))


def _filter_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == rules.ACCEPTED)


@contextmanager
def _process_pending_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    decide: Callable[[DataFrame, DataFrame], DataFrame],
    now: datetime,
) -> Iterator[DataFrame]:
    """Record and yield decisions for pending requests, marking them applied on successful exit."""
    outcomes = warehouse.read(REQUEST_OUTCOMES)
    pending = requests.join(
        outcomes.where("applied_at IS NOT NULL"), "request_id", "left_anti"
    )
    recorded = outcomes.select(
        "request_id", F.struct(TENANT, "outcome").alias("recorded")
    )
    overrides = {
        name: F.nvl2("recorded", f"recorded.{name}", name)
        for name in (TENANT, "outcome")
    }
    evaluated = decide(pending, warehouse.read(REGISTRY)).join(
        recorded, "request_id", "left"
    )
    decisions = checkpoint(evaluated.withColumns(overrides).drop("recorded"))
    warehouse.put(REQUEST_OUTCOMES, decisions)
    yield decisions
    warehouse.put(REQUEST_OUTCOMES, decisions.withColumn("applied_at", F.lit(now)))
