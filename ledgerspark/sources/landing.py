"""Landing zone for feed records, stored as JSON Lines and partitioned by endpoint."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.feeds import LEDGER_FEEDS, get_due_date_range
from ledgerspark.functions.documents import (
    get_field,
    parse_whole,
    plain_numbers,
    record_id,
)
from ledgerspark.functions.ledger import get_ledger_side
from ledgerspark.functions.typed import as_date
from ledgerspark.operators.frames import compute_once
from ledgerspark.tables import FEED_RECORDS, POSITION, TENANT

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_records(records: DataFrame, landing_dir: str) -> None:
    """Append feed records to the landing directory."""
    writer = FEED_RECORDS.conform(records).write.partitionBy("endpoint")
    writer.json(landing_dir, mode="append", timestampFormat=_TIMESTAMP_FORMAT)


def read_landed(
    spark: SparkSession, landing_dir: str, endpoints: Sequence[str]
) -> DataFrame:
    """Read the landed records for ``endpoints``. Partition pruning skips all other files."""
    landed_df = spark.read.json(
        landing_dir, schema=FEED_RECORDS.ddl, timestampFormat=_TIMESTAMP_FORMAT
    )
    return FEED_RECORDS.conform(landed_df.where(F.col("endpoint").isin(*endpoints)))


def ledger_window(
    records: DataFrame,
    as_of: date,
    due_from: date | None = None,
    due_to: date | None = None,
) -> DataFrame:
    """Return payables and receivables as one ledger, filtered to an inclusive due date range.

    An omitted bound defaults to the one that API requests use on ``as_of``.
    """
    default_from, default_to = get_due_date_range(as_of)
    document = F.col("document")
    parsed_df = records.where(F.col("endpoint").isin(*LEDGER_FEEDS)).withColumn(
        "document", parse_whole(plain_numbers("payload"))
    )
    entries_df = compute_once(
        parsed_df,
        id_externo=record_id(document),
        data_vencimento=as_date(get_field(document, "data_vencimento")),
    )
    in_range = F.col("data_vencimento").between(
        due_from or default_from, due_to or default_to
    )
    return entries_df.where(in_range).select(
        TENANT,
        get_ledger_side(F.col("endpoint")).alias("tipo"),
        *POSITION,
        "id_externo",
        "data_vencimento",
    )
