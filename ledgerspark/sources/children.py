"""Child installments, fetched with one unpaginated request per staged payable or receivable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import LEDGER_FEEDS, PaginationConfig
from ledgerspark.functions.documents import FLAT_ID_FIELDS, with_fields
from ledgerspark.operators.frames import compute_once, lookup_join
from ledgerspark.operators.staging import documents_to_versions
from ledgerspark.sources.pages import PagedReader
from ledgerspark.tables import TENANT


def parent_entries(staging: DataFrame) -> DataFrame:
    """Return the staged payables and receivables. An id in both feeds counts as a receivable."""
    return (
        staging.where(F.col("endpoint").isin(*LEDGER_FEEDS))
        .groupBy(TENANT, F.col("id_externo").alias("evento_id"))
        .agg(F.max("endpoint").alias("evento_tipo"))
    )


def child_versions(
    parents: DataFrame,
    child_attempts: DataFrame,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Convert child records of known parents to staging versions, skipping failed requests.

    Each payload is tagged with its parent before it is hashed, so a child that moves to another
    parent counts as changed.
    """
    reader = PagedReader(
        child_attempts.where(F.col("page_no") == pagination.first_page), pagination
    )
    children_df = lookup_join(
        reader.records_of(reader.pages), parents, [TENANT, "evento_id"], "inner"
    )
    tagged_document = with_fields(
        F.col("document"),
        _evento_id=F.col("evento_id"),
        _evento_tipo=F.col("evento_tipo"),
    )
    return documents_to_versions(
        compute_once(children_df, document=tagged_document), FLAT_ID_FIELDS
    )
