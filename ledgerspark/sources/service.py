"""Shared interface and helpers for the accounting API and its token service, live or recorded."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import PaginationConfig
from ledgerspark.functions import documents, typed
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.sources.pages import reply

_REDACTED_TOKEN = "[token]"
_TOKEN_FIELD_PATTERN = r'(?i)(token"\s*:\s*)(?:"(?:[^"\\]++|\\.)++"?|[-0-9]+)'

# Returns each tenant in the input DataFrame with a currently valid ``access_token_enc``.
TokenProvider = Callable[[DataFrame], DataFrame]


class Service(Protocol):
    """Interface implemented by ``live.Fetcher`` and ``recording.RecordedService``."""

    key: MasterKey
    rules: PaginationConfig

    def grants(self, tenants: DataFrame) -> DataFrame:
        """Exchange each tenant's ``refresh_token_enc`` and return the ``parse_grants`` output."""

    def land_feeds(
        self, runs: DataFrame, get_tokens: TokenProvider, as_of: date, folder: str
    ) -> DataFrame:
        """Land and return all feed attempts for ``runs`` (rows of tenant and ``run_id``)."""

    def land_children(
        self, scans: DataFrame, get_tokens: TokenProvider, folder: str
    ) -> DataFrame:
        """Land and return child attempts for runs with a ``scan_no`` and parent ``evento_id``."""


def encrypt_grants(grants: DataFrame, key: MasterKey) -> DataFrame:
    """Encrypt the grants' tokens. Call this first so no plaintext token reaches a shuffle file."""
    encrypted = {
        f"{name}_enc": key.encrypt(name) for name in ("access_token", "refresh_token")
    }
    return grants.withColumns(encrypted).drop("access_token", "refresh_token")


def parse_grants(
    responses: DataFrame, key: MasterKey, *passthrough_columns: Column | str
) -> DataFrame:
    """Parse token service responses into encrypted tokens. Each row needs the ``token`` it sent.

    A failed request has no access token. Its ``answer`` holds the error, with all tokens redacted.
    """
    success_body = F.when(F.col("http_status") < 400, documents.plain_numbers("body"))
    grant = documents.parse_whole(success_body)
    access_token = F.nullif(documents.get_field(grant, "access_token"), F.lit(""))
    redacted_body = F.regexp_replace(
        redact_token("body"), _TOKEN_FIELD_PATTERN, f'$1"{_REDACTED_TOKEN}"'
    )
    grants = responses.withColumn("erro", redact_token("erro")).select(
        *passthrough_columns,
        access_token.alias("access_token"),
        documents.get_field(grant, "refresh_token").alias("refresh_token"),
        typed.as_integer(documents.get_field(grant, "expires_in")).alias("expires_in"),
        F.when(access_token.isNull(), reply(redacted_body)).alias("answer"),
    )
    return encrypt_grants(grants, key)


def redact_token(column: str) -> Column:
    """Redact every occurrence of the row's ``token`` in a string column."""
    return F.replace(column, F.nvl("token", F.lit("")), F.lit(_REDACTED_TOKEN))


def redact_errors(attempts: DataFrame) -> DataFrame:
    """Redact the request's ``token`` from HTTP error bodies and transport errors."""
    body = F.when(F.col("http_status") >= 400, redact_token("body")).otherwise(
        F.col("body")
    )
    return attempts.withColumns({"body": body, "erro": redact_token("erro")})


def land_attempts(attempts: DataFrame, folder: str) -> DataFrame:
    """Write attempts to a new folder and read them back, so later actions do not refetch them."""
    attempts.write.parquet(folder)
    return attempts.sparkSession.read.schema(attempts.schema).parquet(folder)
