"""Streaming jobs that update staging and the mart from feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.plans.mart import refresh_mart
from ledgerspark.plans.staging import stage_records
from ledgerspark.streaming.runner import StreamJob
from ledgerspark.tables import FEED_RECORDS


class StagingStream(StreamJob):
    """Merges each micro-batch into staging. Late records never overwrite newer versions."""

    landed_table = FEED_RECORDS
    arrival_column = "landed_at"

    def apply(self, batch_df: DataFrame) -> None:
        stage_records(self.warehouse, batch_df, self.clock(), track_position=True)


class MartStream(StagingStream):
    """Stages each micro-batch and refreshes its tenants' mart, so corrections apply to past dates.

    A tenant with a malformed record keeps its last valid mart data until a newer version fixes it.
    """

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(batch_df)
        refresh_mart(self.warehouse, TenantSet(batch_df))
