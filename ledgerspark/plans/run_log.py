"""Write the run log, with at most one entry per tenant, run and endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import SUCCESS
from ledgerspark.operators.tenancy import KeySet
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import FEED_KEY, RUN_LOG, TENANT


class RunLog:
    """The run log, scoped to the runs in ``df``. Only their partitions are read."""

    def __init__(self, warehouse: Warehouse, df: DataFrame) -> None:
        self._warehouse = warehouse
        self.runs = KeySet(df.select(TENANT, "run_id"))
        self._entries = self.runs.keep(warehouse.partitions(RUN_LOG, self.runs).read())

    def successes(self) -> DataFrame:
        """Return the feeds logged as successful. Staging is written first, so they are loaded."""
        return self._entries.where(F.col("status") == SUCCESS).select(*FEED_KEY)

    def record(self, feeds: DataFrame) -> None:
        """Upsert feed outcomes, given in the schema of ``PagedReader.feeds``.

        A success is never overwritten. An error is replaced by any different outcome, unless that
        only reports pending pages (``awaited``). Entry ids hash the feed key, so need no counter.
        """
        outcome = F.struct("status", "mensagem_erro")
        logged = self._entries.select(*FEED_KEY, outcome.alias("logged"))
        supersedes_error = (F.col("logged.status") != SUCCESS) & (
            F.col("logged") != outcome
        )
        changes = feeds.join(logged, list(FEED_KEY), "left").where(
            F.col("logged").isNull() | (supersedes_error & ~F.col("awaited"))
        )
        entries = changes.withColumn(
            "id", F.shiftrightunsigned(F.xxhash64(*FEED_KEY), 1)
        )
        self._warehouse.put(RUN_LOG, entries, FEED_KEY)
