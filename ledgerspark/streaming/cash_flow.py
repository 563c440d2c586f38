"""Incrementally update daily cash flow from a stream of payables and receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import LEDGER_FEEDS
from ledgerspark.functions import ledger
from ledgerspark.operators.mart_mappings import INSTALLMENT
from ledgerspark.operators.staging import payloads_to_versions, filter_newer_versions
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.reports.cash_flow import flow_totals
from ledgerspark.streaming.runner import StreamJob
from ledgerspark.tables import CASH_ENTRIES, CASH_FLOW, FEED_RECORDS, POSITION, TENANT


class CashFlowStream(StreamJob):
    """Reassigns amounts between dates, and from planned to realized, as corrections arrive.

    A streaming sum would double-count corrected records. Instead, ``CASH_ENTRIES`` stores the dates
    and amounts of each record's latest version, and ``CASH_FLOW`` is recomputed from it for the
    tenants in each batch. Both writes are idempotent and only happen where rows have changed.
    """

    landed_table = FEED_RECORDS
    arrival_column = "landed_at"

    def transform(self, landed: DataFrame) -> DataFrame:
        return landed.where(F.col("endpoint").isin(*LEDGER_FEEDS))

    def apply(self, batch: DataFrame) -> None:
        tenants = TenantSet(batch)

        def read_entries() -> DataFrame:
            return tenants.keep(self.warehouse.partitions(CASH_ENTRIES, tenants).read())

        mapped = INSTALLMENT.apply(payloads_to_versions(batch), *POSITION).records
        incoming = CASH_ENTRIES.conform(
            mapped.withColumn("well_formed", F.col("findings").isNull())
        )
        self.warehouse.put(
            CASH_ENTRIES, filter_newer_versions(read_entries(), incoming)
        )

        cash_date = ledger.cash_date().alias("data_ref")
        by_day = read_entries().where("well_formed").groupBy(TENANT, cash_date)
        totals = by_day.agg(*flow_totals(), F.count("*").alias("qtd_parcelas"))
        self.warehouse.refresh(CASH_FLOW, tenants, totals)
