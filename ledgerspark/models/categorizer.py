"""Suggest installment categories from each tenant's own categorization history.

The model has one rule per tenant and feature (the ``clue`` column). A feature is a description
token, the counterparty, or the ledger side alone, and its rule predicts the category it co-occurs
with most often. An installment's matching rules are combined in a vote weighted by confidence.
Since each feature has a single rule, scoring joins one row per feature regardless of how many
categories a tenant has.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import is_past_due
from ledgerspark.functions.text import fold, words
from ledgerspark.operators.frames import lookup_join
from ledgerspark.tables import TENANT

# Vote weight is confidence to this power, so many weak features cannot outweigh a strong one.
_VOTE_EXPONENT = 4

# Pseudocounts of counterexamples added to each rule, so a feature seen once does not get full
# confidence. Counterparties need stronger smoothing, as most buy across many categories.
_WORD_SMOOTHING = 1
_COUNTERPARTY_SMOOTHING = 4


def _extract_features(installments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per installment and distinct feature, including an empty bias feature."""
    counterparty = F.concat_ws("", F.lit("@"), fold("pessoa_nome"))
    tokens = F.array_union(words("descricao"), F.array(counterparty, F.lit("")))
    features = F.transform(tokens, lambda token: F.concat_ws(":", token, "tipo"))
    return installments.select(
        TENANT,
        *passthrough_columns,
        F.explode(F.array_append(features, "")).alias("clue"),
    )


@dataclass(frozen=True)
class Categorizer:
    """Rule-based category classifier.

    ``rules`` has the tenant, ``clue``, ``suggested_id`` and ``vote``, and can be saved as a table.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, categorized: DataFrame) -> Categorizer:
        """Fit the rules on installments that have a category."""
        counts = (
            _extract_features(categorized, "categoria_id")
            .groupBy(TENANT, "clue", "categoria_id")
            .count()
        )
        smoothing = F.when(
            F.col("clue").startswith("@"), _COUNTERPARTY_SMOOTHING
        ).otherwise(_WORD_SMOOTHING)
        confidence = F.max("count") / (F.sum("count") + smoothing)
        top_category = F.min_by(
            "categoria_id", F.struct(-F.col("count"), "categoria_id")
        )
        return cls(
            counts.groupBy(TENANT, "clue").agg(
                top_category.alias("suggested_id"),
                (confidence**_VOTE_EXPONENT).cast("decimal(12,11)").alias("vote"),
            )
        )

    def suggest(self, installments: DataFrame) -> DataFrame:
        """Return the key, stored category and ``suggested_id`` per installment of known tenants."""
        id_columns = ["parcela_id", "categoria_id"]
        votes = lookup_join(
            _extract_features(installments, *id_columns),
            self.rules,
            [TENANT, "clue"],
            "inner",
        )
        scores = votes.groupBy(TENANT, *id_columns, "suggested_id").agg(
            F.sum("vote").alias("votes")
        )
        top_category = F.min_by(
            "suggested_id", F.struct(-F.col("votes"), "suggested_id")
        )
        return scores.groupBy(TENANT, *id_columns).agg(
            top_category.alias("suggested_id")
        )


def suggest_categories(installments: DataFrame, train_before: date) -> DataFrame:
    """Train on categorized installments due before ``train_before`` and predict all others."""
    is_training_row = F.col("categoria_id").isNotNull() & is_past_due(
        train_before
    ).eqNullSafe(True)
    return Categorizer.fit(installments.where(is_training_row)).suggest(
        installments.where(~is_training_row)
    )
