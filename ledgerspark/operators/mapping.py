"""Map staged JSON to typed rows.

A mapping is defined once, as a function from a payload to its columns. Each typed field is
registered for validation when the function reads it, so the check for malformed values always
covers exactly the fields that the mapping uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import typed
from ledgerspark.functions.documents import (
    allow_duplicate_json_keys,
    get_field,
    parse_json_column,
)
from ledgerspark.operators.frames import compute_once, alias_columns
from ledgerspark.session import built_once, checkpoint
from ledgerspark.tables import RECORD_KEY, TENANT

MALFORMED = "malformed"
MISSING = "missing"
BOTH_SIDES = "both_sides"


class Payload:
    """Field accessors that a mapping uses to read a staged payload.

    ``texts`` and ``values`` collect the raw and typed expressions of the validated fields, and
    ``checks`` maps each field to its rejection reason and failure condition.
    """

    def __init__(self) -> None:
        self.texts: dict[str, Column] = {}
        self.values: dict[str, Column] = {}
        self.checks: dict[str, tuple[str, Column]] = {}

    def text(self, path: str) -> Column:
        """Return the raw text of a field such as ``cliente.nome``, or null if it is missing."""
        return get_field(F.col("document"), path)

    def required_text(self, field: str) -> Column:
        """Return the raw text of a field, rejecting the record if it is missing."""
        self.texts[field] = self.text(field)
        self.checks[field] = MISSING, F.col(f"texts.{field}").isNull()
        return F.col(f"texts.{field}")

    def amount(self, field: str) -> Column:
        return self._typed(field, typed.as_amount)

    def unrounded_amount(self, field: str) -> Column:
        return F.when(
            self.amount(field).isNotNull(), self._typed(field, typed.as_unrounded)
        )

    def integer(self, field: str) -> Column:
        return self._typed(field, typed.as_integer)

    def flag(self, field: str, default: bool) -> Column:
        return F.coalesce(self._typed(field, typed.as_flag), F.lit(default))

    def date(self, field: str, only_if: Column | None = None) -> Column:
        """Parse a date field. Where ``only_if`` does not hold, return null and skip validation."""
        parsed_date = self._typed(field, typed.as_date)
        if only_if is None:
            return parsed_date
        reason, failed = self.checks[field]
        self.checks[field] = reason, failed & only_if.eqNullSafe(True)
        return F.when(only_if, parsed_date)

    def _typed(self, field: str, parser: Callable[[Column], Column]) -> Column:
        name = f"{field}_{parser.__name__}"
        value = F.col(name)
        if name not in self.values:
            self.values[name] = parser(F.col(f"texts.{field}"))
        if field not in self.checks:
            self.texts[field] = self.text(field)
            self.checks[field] = MALFORMED, typed.is_malformed(
                F.col(f"texts.{field}"), value
            )
        return value


class PayloadMapping:
    """Maps the staged records of the given endpoints to typed rows."""

    def __init__(
        self, endpoints: tuple[str, ...], mapper: Callable[[Payload], dict[str, Column]]
    ) -> None:
        self.endpoints = endpoints
        self._read = mapper

    @built_once
    def _expressions(self) -> tuple[Payload, dict[str, Column], Column]:
        payload = Payload()
        columns = self._read(payload)
        check_results = [
            F.struct(
                F.lit(field).alias("field_name"),
                F.lit(reason).alias("reason"),
                F.col(f"texts.{field}").alias("raw_value"),
                failed.alias("failed"),
            )
            for field, (reason, failed) in payload.checks.items()
        ]
        is_rejected = reduce(or_, (failed for _, failed in payload.checks.values()))
        return payload, columns, F.when(is_rejected, F.array(*check_results))

    def apply(self, staging: DataFrame, *passthrough_columns: str) -> MappedRecords:
        """Map the endpoints' records, keeping their key and ``passthrough_columns``.

        Each payload is parsed once, and each validated field is extracted and converted once.
        """
        allow_duplicate_json_keys(staging.sparkSession)
        payload, columns, check_results = self._expressions()
        parsed = (
            staging.where(F.col("endpoint").isin(*self.endpoints))
            .withColumn("document", parse_json_column("payload"))
            .withColumn("texts", F.struct(*alias_columns(payload.texts)))
        )
        converted = compute_once(
            parsed, document=F.col("document"), texts=F.col("texts"), **payload.values
        )
        records = converted.select(
            *RECORD_KEY,
            *passthrough_columns,
            *alias_columns(columns),
            check_results.alias("findings"),
        )
        collisions = (
            find_colliding_ids(staging, self.endpoints)
            if len(self.endpoints) > 1
            else None
        )
        return MappedRecords(records, tuple(columns), collisions)

    def rows(self, staging: DataFrame) -> DataFrame:
        """Return the tenant and mapped columns of each valid record."""
        return self.apply(staging).rows()


@dataclass(frozen=True)
class MappedRecords:
    """Staged records with their mapped ``columns`` and validation ``findings`` (null if valid).

    If two endpoints feed one table, ``collisions`` has the ids that they share.
    """

    records: DataFrame
    columns: tuple[str, ...]
    collisions: DataFrame | None

    def checkpointed(self) -> MappedRecords:
        """Return a checkpointed copy, so reading both rows and rejects parses the JSON once."""
        return replace(self, records=checkpoint(self.records))

    def rows(self) -> DataFrame:
        """Return the tenant and mapped columns of each valid record."""
        return self.records.where(F.col("findings").isNull()).selectExpr(
            TENANT, *self.columns
        )

    def unambiguous(self) -> MappedRecords:
        """Exclude records whose id appears under both endpoints."""
        if self.collisions is None:
            return self
        non_colliding = self.records.join(
            self.collisions, [TENANT, "id_externo"], "left_anti"
        )
        return replace(self, records=non_colliding, collisions=None)

    def rejects(self) -> DataFrame:
        """Return one row per rejected record and field, with the reason and the raw value."""
        check_results = self.records.selectExpr(*RECORD_KEY, "inline(findings)")
        failures = check_results.where("failed").drop("failed")
        if self.collisions is None:
            return failures
        collisions = self.collisions.selectExpr(
            TENANT,
            "explode(endpoints) AS endpoint",
            "id_externo",
            "'id_externo' AS field_name",
            f"'{BOTH_SIDES}' AS reason",
            "id_externo AS raw_value",
        )
        return failures.unionByName(collisions)


def find_colliding_ids(staging: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    """Find ids that a tenant has under all of the endpoints, which would collide in one table."""
    return (
        staging.where(F.col("endpoint").isin(*endpoints))
        .groupBy(TENANT, "id_externo")
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") == len(endpoints))
        .withColumn("endpoints", F.lit(list(endpoints)))
    )
