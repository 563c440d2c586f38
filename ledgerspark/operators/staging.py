"""Staging: the latest raw copy of every record, rewritten only when its content changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ledgerspark.functions.documents import (
    ID_FIELDS,
    allow_duplicate_json_keys,
    content_hash,
    to_json_text,
    parse_whole,
    plain_numbers,
    record_id,
    get_or_compute_hash,
)
from ledgerspark.operators.frames import compute_once, lookup_join
from ledgerspark.operators.merge import latest_per_key, full_outer_join_by_key
from ledgerspark.operators.ordering import collapse_streaks
from ledgerspark.session import checkpoint
from ledgerspark.tables import FEED_RECORDS, POSITION, RECORD_KEY, TENANT

_VERSION_COLUMNS = (*RECORD_KEY, *POSITION, "payload", "hash_payload")


def documents_to_versions(
    records: DataFrame, id_fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Convert parsed records to versions: key, position, compact payload and content hash.

    Records without an id cannot be staged and are dropped.
    """
    keyed = records.withColumn("id_externo", record_id(F.col("document"), id_fields))
    return (
        keyed.where(F.col("id_externo").isNotNull())
        .withColumn("payload", to_json_text("document"))
        .withColumn("hash_payload", content_hash(F.col("document")))
        .select(*_VERSION_COLUMNS)
    )


def payloads_to_versions(
    records: DataFrame, id_fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Like ``documents_to_versions``, but for raw ``payload`` text, which is preserved as sent."""
    allow_duplicate_json_keys(records.sparkSession)
    parsed = compute_once(records, document=parse_whole(plain_numbers("payload")))
    return (
        parsed.withColumn("id_externo", record_id(F.col("document"), id_fields))
        .where(F.col("id_externo").isNotNull())
        .withColumn("hash_payload", content_hash(F.col("document")))
        .select(*_VERSION_COLUMNS)
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record by feed position, regardless of arrival time."""
    return latest_per_key(versions, RECORD_KEY, POSITION)


def fill_missing_hashes(staging: DataFrame) -> DataFrame:
    """Fill in the content hash of rows that were imported without one."""
    return staging.withColumn("hash_payload", get_or_compute_hash())


def filter_newer_versions(
    stored: DataFrame, versions: DataFrame, *stored_cols: Column
) -> DataFrame:
    """Return each key's latest version, unless the stored row has an equal or later feed position.

    Of the stored rows, only the key, the position and ``stored_cols`` are shuffled.
    """
    position = F.struct(*POSITION)
    existing = stored.select(*RECORD_KEY, position.alias("stored_at"), *stored_cols)
    joined = latest_versions(versions).join(existing, list(RECORD_KEY), "left")
    return joined.where(F.nvl(position > F.col("stored_at"), F.lit(True))).drop(
        "stored_at"
    )


def staging_changes(
    stored: DataFrame, versions: DataFrame, track_position: bool
) -> DataFrame:
    """Return the versions that change staging, flagging content changes as ``written``.

    Only the latest version of a key is compared with the stored row. It is written if the key is
    new or the content differs. An unchanged row keeps its payload and timestamp. With
    ``track_position`` its position is still updated, which a stream needs to discard late-arriving
    versions. A stored payload is used only if it was imported without a hash.
    """
    unhashed = F.when(F.col("hash_payload").isNull(), F.col("payload")).alias(
        "unhashed"
    )
    newer = filter_newer_versions(
        stored, versions, F.col("hash_payload").alias("known_hash"), unhashed
    )
    is_unchanged = F.col("hash_payload").eqNullSafe(
        get_or_compute_hash("unhashed", "known_hash")
    )
    changes = compute_once(newer, written=~is_unchanged).where(
        F.col("written") | track_position
    )
    payload = F.when(F.col("written"), F.col("payload"))
    return changes.withColumn("payload", payload).select(*_VERSION_COLUMNS, "written")


def apply_changes(rows: DataFrame, same_key: WindowSpec, now: datetime) -> DataFrame:
    """Upsert the output of ``staging_changes`` into the staged rows. Nothing is deleted.

    ``rows`` is the union of the changes and the stored rows, where ``written`` is null for stored
    rows. A key containing a null never matches another key.
    """
    written = F.col("written")
    is_change = written.isNotNull() & F.concat(*RECORD_KEY).isNotNull()
    change = F.first(F.when(is_change, F.struct(written, *POSITION)), ignorenulls=True)
    with_change = rows.withColumn("change", change.over(same_key))
    merged = with_change.where(
        F.nvl(written, ~F.col("change.written").eqNullSafe(True))
    )
    position_updates = {name: F.nvl(f"change.{name}", name) for name in POSITION}
    staged_at = F.when(written, F.lit(now)).otherwise(F.col("sincronizado_em"))
    return merged.withColumns({**position_updates, "sincronizado_em": staged_at}).drop(
        "change"
    )


def detect_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify each key as ``inserted``, ``changed``, ``unchanged`` or ``absent``.

    A stored key is absent if its feed sent other records but not this one. Staging never deletes,
    so this is how records that were removed at the source can be found.
    """
    batch = checkpoint(latest_versions(versions.drop("payload")))
    batch_feeds = batch.select(TENANT, "endpoint").distinct()
    existing = fill_missing_hashes(
        lookup_join(stored, batch_feeds, [TENANT, "endpoint"], "left_semi")
    )
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "absent")
        .when(F.col("old.hash_payload") == F.col("new.hash_payload"), "unchanged")
        .otherwise("changed")
    )
    joined = full_outer_join_by_key(
        existing.select(*RECORD_KEY, "hash_payload"), batch, RECORD_KEY
    )
    return joined.select(*RECORD_KEY, change_kind.alias("change_kind"), "new.run_id")


def count_duplicates(versions: DataFrame) -> DataFrame:
    """Return each record occurrence with the number of ``copies`` that share its key and hash."""
    content_key = [*RECORD_KEY, "hash_payload"]
    occurrences = checkpoint(versions.drop("payload").distinct())
    counts = occurrences.groupBy(*content_key).agg(F.count("*").alias("copies"))
    return lookup_join(occurrences, counts, content_key).select(
        TENANT, "endpoint", *POSITION, "id_externo", "hash_payload", "copies"
    )


def record_history(versions: DataFrame) -> DataFrame:
    """Build each record's version history, with the range of runs in which each version was current.

    Staging keeps only the latest version. Reverting to earlier content counts as a new version.
    """
    occurrences = versions.dropDuplicates(list(FEED_RECORDS.key))
    streaks = collapse_streaks(
        occurrences, RECORD_KEY, POSITION, "hash_payload", from_first=["payload"]
    )
    return streaks.select(
        *RECORD_KEY,
        F.col("stretch_no").cast("int").alias("version_no"),
        F.col("first.run_id").alias("first_run"),
        F.col("last.run_id").alias("last_run"),
        F.col("length").alias("sightings"),
        F.col("next.run_id").alias("replaced_in_run"),
        "first.payload",
    )
