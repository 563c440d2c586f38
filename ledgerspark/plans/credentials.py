"""Encrypted token storage, token refresh and master key rotation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.crypto import MasterKey
from ledgerspark.operators.registry import NO_TOKEN, USABLE, is_token_fresh
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.session import checkpoint
from ledgerspark.sources.service import Service
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import PENDING_GRANTS, REGISTRY, TENANT, Table

DEFAULT_TOKEN_SECONDS = 3600

RENEWED = "renewed"
REFUSED = "refused"
UNREADABLE = "unreadable"

_TOKEN_COLUMNS = ("access_token_enc", "refresh_token_enc")


class KeyRotationError(RuntimeError):
    """Some secrets cannot be decrypted with either key. The stored table was left unchanged."""


@dataclass(frozen=True)
class Vault:
    """Storage for tenants' encrypted tokens, in the registry or in a separate ``table``.

    Token expiry is always stored in the registry.
    """

    warehouse: Warehouse
    table: Table = REGISTRY

    def tokens(self, tenants: TenantSet) -> DataFrame:
        """Return the encrypted tokens and registry columns of the registered ``tenants``."""

        def read_tenant_rows(table: Table) -> DataFrame:
            stored = self.warehouse.partitions(table, tenants).read()
            return tenants.keep(stored.withColumnRenamed("id", TENANT))

        if self.table is REGISTRY:
            return read_tenant_rows(REGISTRY)
        return (
            read_tenant_rows(REGISTRY)
            .drop(*_TOKEN_COLUMNS)
            .join(read_tenant_rows(self.table), TENANT, "left")
        )

    def store(self, encrypted_grants: DataFrame, now: datetime) -> DataFrame:
        """Store each registered tenant's latest tokens.

        The latest grant sets the access token and its expiry. The token service does not always
        send a refresh token, so the latest non-null one is kept. Returns the tenants that had a
        grant, and whether each got a ``new_refresh_token``.
        """
        self.store_pending(now)
        return self._store(encrypted_grants, now)

    def renew(self, tenants: TenantSet, service: Service, now: datetime) -> DataFrame:
        """Call the token service once for each tenant whose access token is missing or expiring.

        Returns each tenant's ``outcome``: ``usable`` or ``renewed`` on success, and ``no_token``,
        ``unreadable`` or ``refused`` on failure. Failures include a ``token_failure`` with the
        reason and any response from the service.

        Refresh tokens may be single-use, so responses are first persisted as pending grants. If
        storing them then fails, the next job that uses the token store retries it.
        """
        self.store_pending(now)
        states = self.tokens(tenants).withColumn(
            "outcome", _stored_token_outcome(service.key, now)
        )
        grants = service.grants(
            states.where("outcome IS NULL").select(TENANT, "refresh_token_enc")
        )
        self.warehouse.replace(
            PENDING_GRANTS, grants.withColumn("granted_at", F.lit(now))
        )
        responses = self.warehouse.read(PENDING_GRANTS)
        self.store_pending(now)
        refresh_outcome = F.nvl2(
            responses["access_token_enc"], F.lit(RENEWED), F.lit(REFUSED)
        )
        outcome = F.nvl("outcome", refresh_outcome)
        failure = F.when(
            ~outcome.isin(USABLE, RENEWED), F.concat_ws(": ", outcome, "answer")
        )
        joined = states.select(TENANT, "outcome").join(responses, TENANT, "left")
        return checkpoint(
            joined.select(
                TENANT, outcome.alias("outcome"), failure.alias("token_failure")
            )
        )

    def store_pending(self, now: datetime) -> None:
        """Store the tokens from any pending grants, then clear ``PENDING_GRANTS``."""
        pending = self.warehouse.partitions(PENDING_GRANTS)
        if pending.folders():
            grants = pending.read()
            self._store(grants.where(F.col("access_token_enc").isNotNull()), now)
            pending.replace(grants.limit(0))

    def _store(self, grants: DataFrame, now: datetime) -> DataFrame:
        order = F.struct("granted_at", "grant_id")
        ttl_seconds = F.coalesce("expires_in", F.lit(DEFAULT_TOKEN_SECONDS)).cast(
            "bigint"
        )
        expiry = F.timestamp_micros(
            F.unix_micros("granted_at") + ttl_seconds * 1_000_000
        )
        refresh_token_order = F.when(F.col("refresh_token_enc").isNotNull(), order)
        latest = checkpoint(
            grants.withColumn("expiry", expiry)
            .groupBy(F.col(TENANT).alias("id"))
            .agg(
                F.max_by(F.struct("access_token_enc", "expiry"), order).alias("access"),
                F.max_by("refresh_token_enc", refresh_token_order).alias("refresh"),
            )
            .join(self.warehouse.read(REGISTRY), "id", "left_semi")
        )
        token_updates = {
            "access_token_enc": F.nvl2(
                "access", "access.access_token_enc", "access_token_enc"
            ),
            "refresh_token_enc": F.coalesce("refresh", "refresh_token_enc"),
        }
        timestamp_updates = {
            "access_token_expira": F.nvl2(
                "access", "access.expiry", "access_token_expira"
            ),
            "atualizado_em": F.nvl2("access", F.lit(now), "atualizado_em"),
        }
        # Write tokens first: a new token left with a stale expiry only causes an extra refresh.
        steps = [
            (self.table, "full", token_updates),
            (REGISTRY, "left", timestamp_updates),
        ]
        if self.table is REGISTRY:
            steps = [(REGISTRY, "left", token_updates | timestamp_updates)]
        if tenants := TenantSet(latest, "id", saved=True):
            for table, how, updates in steps:
                partitions = self.warehouse.partitions(table, tenants)
                key = table.bucket_by
                joined = partitions.read().join(
                    latest.withColumnRenamed("id", key), key, how
                )
                partitions.replace(joined.withColumns(updates))
        return latest.select(
            "id", F.col("refresh").isNotNull().alias("new_refresh_token")
        )


def _stored_token_outcome(key: MasterKey, now: datetime) -> Column:
    """Derive a tenant's outcome from its stored tokens; null if a token refresh is needed."""
    access_token, refresh_token = map(key.decrypt, _TOKEN_COLUMNS)
    has_fresh_token = is_token_fresh(now) & F.col("access_token_enc").isNotNull()
    return (
        F.when(has_fresh_token & access_token.isNull(), UNREADABLE)
        .when(has_fresh_token & (access_token != ""), USABLE)
        .when(F.col("refresh_token_enc").isNull() | (refresh_token == ""), NO_TOKEN)
        .when(refresh_token.isNull(), UNREADABLE)
    )


def rotate_master_key(
    warehouse: Warehouse,
    old_key: MasterKey,
    new_key: MasterKey,
    table: Table = REGISTRY,
) -> None:
    """Re-encrypt every ``*_enc`` column of a table with a new key.

    The rotated rows are checkpointed, and replace the stored table only if the new key decrypts
    every value in them. Values that already use the new key are kept, so the job is idempotent.
    """
    secret_cols = [column for column in table.columns if column.endswith("_enc")]
    reencrypted = {
        name: F.coalesce(new_key.reseal(name, old_key), name) for name in secret_cols
    }
    rotated = checkpoint(warehouse.read(table).withColumns(reencrypted))
    decrypt_failed = (
        F.col(name).isNotNull() & new_key.decrypt(name).isNull() for name in secret_cols
    )
    if failures := rotated.where(reduce(or_, decrypt_failed)).count():
        raise KeyRotationError(f"{failures} rows of {table.name} open with neither key")
    warehouse.replace(table, rotated)
