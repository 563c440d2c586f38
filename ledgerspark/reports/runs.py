"""Feed health reports built from the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import ERROR, FEEDS, RUNNING, SUCCESS
from ledgerspark.functions.money import or_zero, safe_ratio
from ledgerspark.operators.merge import latest_per_key
from ledgerspark.operators.ordering import collapse_streaks, top_per_group
from ledgerspark.operators.registry import is_scheduled, sync_periods_elapsed
from ledgerspark.tables import TENANT

_LOG_ORDER = ("iniciado_em", "id")


def sync_history(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return each tenant's latest log entries across all endpoints."""
    entries_df = log.selectExpr(
        "id",
        TENANT,
        "endpoint",
        "iniciado_em",
        "finalizado_em",
        "status",
        "registros",
        "mensagem_erro AS erro",
    )
    return top_per_group(
        entries_df, [TENANT], [F.desc(column) for column in _LOG_ORDER], limit
    )


def sync_summary(log: DataFrame) -> DataFrame:
    """Return one row per tenant with each feed's latest status and its record count or error."""
    status = F.col("status")
    detail = F.when(status == SUCCESS, F.col("registros").cast("string")).when(
        status == ERROR, F.col("mensagem_erro")
    )
    feed_columns = [
        F.max(F.when(F.col("endpoint") == feed, value)).alias(f"{feed}_{name}")
        for feed in FEEDS
        for name, value in (("status", status), ("detail", detail))
    ]
    failed_count = F.count_if(F.col("endpoint").isin(*FEEDS) & (status == ERROR))
    latest_df = latest_per_key(log, [TENANT, "endpoint"], _LOG_ORDER)
    return latest_df.groupBy(TENANT).agg(
        *feed_columns, failed_count.cast("int").alias("feeds_failed")
    )


def failure_streaks(log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per tenant and feed, ignoring unfinished runs."""
    finished_df = log.where(F.col("status").isin(SUCCESS, ERROR))
    streaks_df = collapse_streaks(
        finished_df,
        [TENANT, "endpoint"],
        _LOG_ORDER,
        "status",
        from_last=["mensagem_erro"],
    )
    return streaks_df.where(
        (F.col("status") == ERROR) & (F.col("length") >= min_failures)
    ).select(
        F.col("first.id").alias("first_id"),
        TENANT,
        "endpoint",
        F.col("length").alias("failures"),
        F.col("first.iniciado_em").alias("first_at"),
        F.col("last.iniciado_em").alias("last_at"),
        F.col("last.mensagem_erro").alias("last_error"),
        F.col("next.iniciado_em").alias("recovered_at"),
    )


def feed_freshness(
    registry: DataFrame, log: DataFrame, now: datetime, missed_periods: int = 3
) -> DataFrame:
    """Return the last attempt and last success times for each feed of each scheduled tenant.

    The last-sync timestamp advances even if feeds fail, so it does not measure data freshness. A
    feed is ``stale`` if it has not succeeded within ``missed_periods`` of its tenant's sync periods.
    """
    feed_keys = [TENANT, "endpoint"]
    started_at = F.col("iniciado_em")
    latest_df = log.groupBy(*feed_keys).agg(
        F.max(started_at).alias("last_try_at"),
        F.max(F.when(F.col("status") == SUCCESS, started_at)).alias("last_success_at"),
    )
    expected_df = registry.where(is_scheduled()).select(
        F.col("id").alias(TENANT),
        F.explode(F.lit(list(FEEDS))).alias("endpoint"),
        "sync_frequencia_min",
    )
    is_stale = sync_periods_elapsed("last_success_at", now, missed_periods)
    return expected_df.join(latest_df, feed_keys, "left").withColumn("stale", is_stale)


def hourly_health(log: DataFrame) -> DataFrame:
    """Aggregate run metrics per endpoint and UTC hour. Supports batch and streaming input."""
    status = F.col("status")
    start_micros = F.unix_micros("iniciado_em")
    hour_start = F.timestamp_micros(
        start_micros - F.pmod(start_micros, F.lit(3_600_000_000))
    )
    run_count = F.count("*")
    error_count = F.count_if(status == ERROR)
    return log.groupBy("endpoint", hour_start.alias("hour_start")).agg(
        run_count.alias("runs"),
        error_count.alias("errors"),
        F.count_if(status == RUNNING).alias("unfinished"),
        safe_ratio(error_count, run_count).alias("error_rate"),
        or_zero(F.sum(F.when(status == SUCCESS, F.col("registros")))).alias(
            "registros"
        ),
        F.max(F.unix_micros("finalizado_em") - start_micros).alias("slowest_micros"),
    )
