"""Incrementally update hourly feed health metrics from a stream of run log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.reports.runs import hourly_health
from ledgerspark.streaming.runner import StreamJob
from ledgerspark.tables import RUN_LOG, SYNC_HEALTH


class HealthStream(StreamJob):
    """Aggregates in Spark's state store and upserts the hours that changed into ``SYNC_HEALTH``.

    The state has one row per endpoint and hour regardless of tenant count, so it needs few
    partitions and no watermark. Each batch contains cumulative totals, so the upsert is idempotent.
    """

    landed_table = RUN_LOG
    arrival_column = "id"
    stream_settings = {"spark.sql.shuffle.partitions": 4}

    def transform(self, landed: DataFrame) -> DataFrame:
        return hourly_health(landed)

    def apply(self, batch: DataFrame) -> None:
        self.warehouse.put(SYNC_HEALTH, batch)
