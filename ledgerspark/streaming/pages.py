"""Stream API pages into staging, processing each feed once and only when it is complete."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import FEEDS, PaginationConfig
from ledgerspark.operators.frames import lookup_join
from ledgerspark.operators.staging import documents_to_versions
from ledgerspark.operators.tenancy import KeySet
from ledgerspark.plans.staging import stage_versions
from ledgerspark.session import checkpoint
from ledgerspark.sources.pages import PagedReader, count_records
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.runner import StreamJob, utc_now
from ledgerspark.tables import API_PAGES, CLOSED_FEEDS, FEED_KEY, PENDING_PAGES


class PageStream(StreamJob):
    """Buffers the page attempts of incomplete feeds in ``PENDING_PAGES`` until the rest arrive.

    A feed is closed once no further attempt can change its outcome. Write order matters: a
    successful feed's records are staged, then the feed is recorded in ``CLOSED_FEEDS``, and only
    then are its pending attempts deleted. Attempts for closed feeds are ignored. Each micro-batch
    processes only the feeds it contains pages for.
    """

    landed_table = API_PAGES
    arrival_column = "fetched_at"

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], datetime] = utc_now,
        rules: PaginationConfig = PaginationConfig(),
    ) -> None:
        super().__init__(warehouse, clock)
        self.rules = rules

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.where(F.col("endpoint").isin(*FEEDS))

    def apply(self, batch_df: DataFrame) -> None:
        warehouse = self.warehouse
        feed_keys = KeySet(batch_df.select(*FEED_KEY))
        already_closed_df, pending_df = (
            feed_keys.keep(warehouse.partitions(table, feed_keys).read())
            for table in (CLOSED_FEEDS, PENDING_PAGES)
        )
        pages_df = pending_df.unionByName(count_records(batch_df))
        open_df = lookup_join(
            pages_df, already_closed_df.select(*FEED_KEY), FEED_KEY, "left_anti"
        )
        attempts_df = checkpoint(open_df.dropDuplicates(list(API_PAGES.key)))

        reader = PagedReader(attempts_df, self.rules)
        versions_df = checkpoint(documents_to_versions(reader.feed_records()))
        id_counts_df = versions_df.groupBy(*FEED_KEY).agg(
            F.count_distinct("id_externo").alias("distinct_ids")
        )
        closed_df = reader.feeds.where(~F.col("awaited"))

        stage_versions(
            warehouse, versions_df, versions_df, self.clock(), track_position=True
        )
        warehouse.put(
            CLOSED_FEEDS, closed_df.join(id_counts_df, list(FEED_KEY), "left").fillna(0)
        )
        warehouse.swap(
            PENDING_PAGES,
            feed_keys,
            lookup_join(attempts_df, closed_df, FEED_KEY, "left_anti"),
        )
