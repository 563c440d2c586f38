"""Jobs that call the API, with responses replayed from recorded exchanges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.crypto import MasterKey
from ledgerspark.plans.credentials import Vault
from ledgerspark.plans.fetch import LiveSource, fetch_due_feeds
from ledgerspark.plans.sync import due_tenants
from ledgerspark.queries.context import NOW, DataSource, read, create_scratch_warehouse
from ledgerspark.session import new_scratch_path
from ledgerspark.sources.recording import RecordedService
from ledgerspark.tables import API_EXCHANGES, TENANT, TENANT_TOKENS

# Public dummy key. It only decrypts the fake tokens in sample exports.
SAMPLE_KEY = b"invented-master-key-for-tests-01"


def _build_replay_fixtures(
    spark: SparkSession, data: DataSource, master_key: str | bytes
) -> tuple[Vault, RecordedService]:
    service = RecordedService(
        read(spark, data, API_EXCHANGES), MasterKey(spark, master_key)
    )
    return Vault(create_scratch_warehouse(spark, data), TENANT_TOKENS), service


def renew_tokens(
    spark: SparkSession,
    data: DataSource,
    now: datetime = NOW,
    master_key: str | bytes = SAMPLE_KEY,
) -> DataFrame:
    """Refresh expiring tokens for due tenants and return the outcomes and stored token digests."""
    token_store, service = _build_replay_fixtures(spark, data, master_key)
    tenants = due_tenants(token_store.warehouse, now)
    outcomes = token_store.renew(tenants, service, now)
    return outcomes.join(token_store.tokens(tenants), TENANT).select(
        TENANT,
        "outcome",
        service.key.fingerprint("access_token_enc").alias("access_sha256"),
        service.key.fingerprint("refresh_token_enc").alias("refresh_sha256"),
        "access_token_expira",
        "atualizado_em",
    )


def fetch_live_feeds(
    spark: SparkSession,
    data: DataSource,
    now: datetime = NOW,
    master_key: str | bytes = SAMPLE_KEY,
) -> DataFrame:
    """Refresh tokens, fetch and land the due tenants' feeds, and return each feed's outcome."""
    landing_dir = new_scratch_path(spark, "landing")
    return fetch_due_feeds(
        LiveSource(
            *_build_replay_fixtures(spark, data, master_key), landing_dir, lambda: now
        )
    )
