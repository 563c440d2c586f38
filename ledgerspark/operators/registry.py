"""Tenant registry rules for sync scheduling and request validation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.frames import lookup_join
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.tables import TENANT

DEFAULT_FREQUENCY_MINUTES = 60
MIN_FREQUENCY_MINUTES = 5
TOKEN_MARGIN = timedelta(seconds=60)

REQUEST_ORDER = ("requested_at", "request_id")

ACCEPTED = "accepted"
CREATED = "created"
INVALID = "invalid"
UNKNOWN = "unknown"
INACTIVE = "inactive"
NO_TOKEN = "no_token"
DUPLICATE_TAX_ID = "duplicate_cnpj"

USABLE = "usable"
REFRESHABLE = "refreshable"
UNAUTHORIZED = "unauthorized"


def has_refresh_token() -> Column:
    """Whether the tenant has a refresh token, meaning it has authorized access to its data."""
    return F.col("refresh_token_enc").isNotNull()


def is_scheduled() -> Column:
    """Whether the tenant is active, authorized and set to sync on a schedule."""
    return F.col("ativo") & F.col("sync_ativo") & has_refresh_token()


def sync_periods_elapsed(timestamp_col: str, now: datetime, periods: int = 1) -> Column:
    """Whether ``timestamp_col`` is null or older than ``periods`` of the tenant's sync intervals."""
    elapsed_micros = F.unix_micros(F.lit(now)) - F.unix_micros(timestamp_col)
    threshold_micros = F.col("sync_frequencia_min").cast("bigint") * (
        periods * 60_000_000
    )
    return F.col(timestamp_col).isNull() | (elapsed_micros > threshold_micros)


def is_due(now: datetime) -> Column:
    """Whether the tenant is due for a scheduled sync."""
    return is_scheduled() & sync_periods_elapsed("ultimo_sync_em", now)


def is_token_fresh(now: datetime) -> Column:
    """Whether the access token expires more than ``TOKEN_MARGIN`` after ``now``."""
    return F.col("access_token_expira") > now + TOKEN_MARGIN


def credential(now: datetime) -> Column:
    """Classify the access token as ``usable``, ``refreshable`` or ``unauthorized``."""
    return (
        F.when(F.col("access_token_enc").isNotNull() & is_token_fresh(now), USABLE)
        .when(has_refresh_token(), REFRESHABLE)
        .otherwise(UNAUTHORIZED)
    )


def set_columns(registry: DataFrame, tenants: TenantSet, **values: object) -> DataFrame:
    """Return the registry with the given column values set for ``tenants``."""
    updated = tenants.keep(registry, "id").withColumns(
        {column: F.lit(value) for column, value in values.items()}
    )
    return tenants.drop(registry, "id").unionByName(updated)


def filter_requests_by_action(requests: DataFrame, *actions: str) -> DataFrame:
    """Return the requests for the given actions, deduplicating repeated deliveries."""
    return requests.where(F.col("acao").isin(*actions)).distinct()


def editable_fields() -> list[Column]:
    """Return the columns that a create or update request sets, with defaults for omitted values."""
    defaults = {"sync_ativo": True, "sync_frequencia_min": DEFAULT_FREQUENCY_MINUTES}
    fields = ("nome", "cnpj", "email_contato", *defaults)
    return [F.coalesce(name, F.lit(defaults.get(name))).alias(name) for name in fields]


def _is_invalid() -> Column:
    interval_too_short = F.col("sync_frequencia_min") < MIN_FREQUENCY_MINUTES
    return F.col("nome").isNull() | interval_too_short.eqNullSafe(True)


def _join_tenant_state(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``tenant`` struct with the state of each request's tenant; null if unregistered."""
    state = F.struct("ativo", has_refresh_token().alias("has_token")).alias("tenant")
    return lookup_join(
        requests, registry.select(F.col("id").alias(TENANT), state), [TENANT]
    )


def _earliest_request_per_tax_id(requests: DataFrame, id_col: str) -> DataFrame:
    """Return ``id_col`` of the earliest request for each tax id, as ``first_claim``."""
    earliest_id = F.min_by(id_col, F.struct(*REQUEST_ORDER)).alias("first_claim")
    return requests.where(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(earliest_id)


def evaluate_create_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return create requests with their ``outcome``. An unused tax id goes to the first valid one."""
    creates = filter_requests_by_action(requests, "create")
    earliest = _earliest_request_per_tax_id(creates.where(~_is_invalid()), "request_id")
    unused_tax_ids = earliest.join(
        registry.select("cnpj").distinct(), "cnpj", "left_anti"
    )
    is_available = F.col("cnpj").isNull() | (
        F.col("first_claim") == F.col("request_id")
    )
    outcome = (
        F.when(_is_invalid(), INVALID)
        .when(is_available, CREATED)
        .otherwise(DUPLICATE_TAX_ID)
    )
    return lookup_join(creates, unused_tax_ids, ["cnpj"]).select(
        *requests.columns, outcome.alias("outcome")
    )


def decide_updates(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return update requests with their ``outcome``.

    A tax id is rejected if it is registered to another tenant, even one that releases it in this
    batch, or if another tenant requested it first.
    """
    tax_id_owners = (
        registry.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(F.count("*").alias("holders"), F.min("id").alias("holder"))
    )
    has_other_owner = (F.col("holders") > 1) | (F.col("holder") != F.col(TENANT))
    rejection_reason = (
        F.when(_is_invalid(), INVALID)
        .when(F.col("tenant").isNull(), UNKNOWN)
        .when(has_other_owner, DUPLICATE_TAX_ID)
    )
    updates = _join_tenant_state(
        filter_requests_by_action(requests, "update"), registry
    )
    checked = lookup_join(updates, tax_id_owners, ["cnpj"]).withColumn(
        "refusal", rejection_reason
    )
    earliest = _earliest_request_per_tax_id(
        checked.where(F.col("refusal").isNull()), TENANT
    )
    batch_conflict = F.when(F.col("first_claim") != F.col(TENANT), DUPLICATE_TAX_ID)
    outcome = F.coalesce("refusal", batch_conflict, F.lit(ACCEPTED))
    return lookup_join(checked, earliest, ["cnpj"]).select(
        *requests.columns, outcome.alias("outcome")
    )


def decide_removals(requests: DataFrame, registry: DataFrame, action: str) -> DataFrame:
    """Return deactivate or purge requests with their ``outcome``, accepting any registered tenant."""
    outcome = F.when(F.col("tenant").isNull(), UNKNOWN).otherwise(ACCEPTED)
    with_state = _join_tenant_state(
        filter_requests_by_action(requests, action), registry
    )
    return with_state.select(*requests.columns, outcome.alias("outcome"))


def evaluate_sync_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return manual sync requests with their ``outcome``, ignoring the tenant's schedule."""
    outcome = (
        F.when(F.col("tenant").isNull(), UNKNOWN)
        .when(~F.col("tenant.ativo"), INACTIVE)
        .when(~F.col("tenant.has_token"), NO_TOKEN)
        .otherwise(ACCEPTED)
    )
    with_state = _join_tenant_state(
        filter_requests_by_action(requests, "sync"), registry
    )
    return with_state.select("request_id", TENANT, outcome.alias("outcome"))
