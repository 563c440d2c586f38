"""Base class for Structured Streaming jobs that read from a landing directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.session import settings
from ledgerspark.sources.warehouse import COMPRESSION, Warehouse
from ledgerspark.tables import Table


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


class StreamJob(ABC):
    """Incrementally updates warehouse tables from Parquet files in a landing directory.

    Spark reprocesses a micro-batch if the job stops before committing it to the checkpoint, so
    every job must apply batches idempotently. Jobs do not use watermarks, which would drop
    late-arriving corrections.
    """

    landed_table: ClassVar[Table]
    arrival_column: ClassVar[str]
    stream_settings: ClassVar[Mapping[str, object]] = {}

    def __init__(
        self, warehouse: Warehouse, clock: Callable[[], datetime] = utc_now
    ) -> None:
        self.warehouse = warehouse
        self.clock = clock

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream before it is passed to ``apply`` in micro-batches."""
        return source_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the warehouse."""

    def start(
        self,
        landing_dir: str,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from ``checkpoint_dir`` if it has a checkpoint.

        With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until it is stopped.
        Otherwise it processes the available files and terminates.
        """
        reader = self.warehouse.spark.readStream.schema(self.landed_table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        source_df = reader.option("recursiveFileLookup", "true").parquet(landing_dir)
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # A streaming query copies the session config at start, so the overrides outlive this block.
        with settings(self.warehouse.spark, self.stream_settings):
            return writer.start()

    def catch_up(
        self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
    ) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(
            landing_dir, checkpoint_dir, files_per_batch=files_per_batch
        ).awaitTermination()

    def replay(self, history_df: DataFrame, base_dir: str, num_chunks: int = 3) -> None:
        """Backfill from historical data, split into ``num_chunks`` chunks in arrival order.

        The query stops after each chunk and resumes from its checkpoint for the next.
        """
        arrival_time = F.col(self.arrival_column).cast("double")
        probabilities = [i / num_chunks for i in range(1, num_chunks)]
        boundaries = history_df.select(arrival_time.alias("at")).approxQuantile(
            "at", probabilities, 0.01
        )
        landing_dir = f"{base_dir}/landing"
        checkpoint_dir = f"{base_dir}/progress"
        for lower, upper in zip(
            [float("-inf"), *boundaries], [*boundaries, float("inf")]
        ):
            chunk_df = history_df.where(
                (arrival_time > lower) & (arrival_time <= upper)
            )
            chunk_df.write.parquet(landing_dir, "append", compression=COMPRESSION)
            self.catch_up(landing_dir, checkpoint_dir)
