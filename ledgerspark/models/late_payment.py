"""Estimate the probability that a receivable is paid late.

Payment behavior varies by counterparty, but most have few past receivables. Each counterparty's
late rate is therefore shrunk toward its tenant's rate, and each tenant's toward the overall rate
(empirical Bayes). The prior strength is estimated from the variance between groups. Training takes
two aggregations, and scoring takes two joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import (
    CANCELLED,
    RECEIVABLE,
    counterparty_key,
    is_past_due,
    is_ledger_side,
)
from ledgerspark.operators.frames import lookup_join
from ledgerspark.session import checkpoint
from ledgerspark.tables import TENANT

_MIN_PRIOR_STRENGTH = 1.0
_MAX_PRIOR_STRENGTH = 1000.0


def _is_late() -> Column:
    return F.col("data_pagamento").isNull() | (
        F.col("data_pagamento") > F.col("data_vencimento")
    )


@dataclass(frozen=True)
class LatePaymentModel:
    """Overall, tenant and counterparty late rates. Both DataFrames can be saved as tables."""

    overall_rate: float
    tenant_rates: DataFrame
    counterparty_rates: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> LatePaymentModel:
        """Fit the model on receivables whose due date has passed."""
        counts = checkpoint(
            history.groupBy(TENANT, counterparty_key()).agg(
                F.count("*").alias("seen"), F.count_if(_is_late()).alias("late")
            )
        )
        num_observed, num_late = counts.agg(F.sum("seen"), F.sum("late")).first()
        overall_rate = ((num_late or 0) + 1) / ((num_observed or 0) + 2)
        # Weight a tenant's counterparties equally, regardless of how many receivables each has.
        tenant_counts = counts.groupBy(TENANT).agg(
            F.count("*").alias("seen"),
            F.sum(F.col("late") / F.col("seen")).alias("late"),
        )
        tenant_rates = _smooth_rates(
            tenant_counts.withColumn("prior", F.lit(overall_rate))
        )
        counterparty_counts = counts.where(F.col("counterparty").isNotNull())
        counterparty_rates = _smooth_rates(
            lookup_join(
                counterparty_counts, tenant_rates.toDF(TENANT, "prior"), [TENANT]
            )
        )
        return cls(overall_rate, tenant_rates, counterparty_rates)

    def score(self, receivables: DataFrame) -> DataFrame:
        """Add ``risk`` from the most specific rate available. Only tenant and name are read."""
        df = receivables.select("*", counterparty_key())
        counterparty_rates = self.counterparty_rates.withColumnRenamed(
            "rate", "own_rate"
        )
        df = lookup_join(
            lookup_join(df, counterparty_rates, [TENANT, "counterparty"]),
            self.tenant_rates,
            [TENANT],
        )
        risk = F.coalesce("own_rate", "rate", F.lit(self.overall_rate))
        return df.select(*receivables.columns, risk.alias("risk"))


def _smooth_rates(groups: DataFrame) -> DataFrame:
    """Compute each group's ``rate`` by shrinking ``late / seen`` toward its ``prior``.

    The prior strength is the beta-binomial method-of-moments estimate: the more overdispersed the
    groups are, the less weight the prior gets.
    """
    num_observed = F.col("seen")
    num_late = F.col("late")
    prior = F.col("prior")
    variance = prior * (1 - prior)
    excess_variance = F.sum(
        (num_late - num_observed * prior) ** 2 / num_observed - variance
    )
    correlation = (
        groups.agg(
            F.try_divide(excess_variance, F.sum((num_observed - 1) * variance))
        ).first()[0]
        or 0.0
    )
    prior_strength = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_STRENGTH
    prior_strength = min(max(prior_strength, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH)
    rate = (num_late + prior_strength * prior) / (num_observed + prior_strength)
    return groups.withColumn("rate", rate).drop("seen", "late", "prior")


def late_payment_risk(
    installments: DataFrame, train_before: date, as_of: date
) -> DataFrame:
    """Train on receivables due before ``train_before`` and score those due on or after it.

    ``late`` is the actual outcome for receivables due before ``as_of``, for model evaluation.
    """
    not_cancelled = ~F.col("status").eqNullSafe(CANCELLED)
    receivables = installments.where(is_ledger_side(RECEIVABLE) & not_cancelled)
    model = LatePaymentModel.fit(receivables.where(is_past_due(train_before)))
    return model.score(receivables.where(~is_past_due(train_before))).select(
        TENANT,
        "parcela_id",
        "data_vencimento",
        "risk",
        F.when(is_past_due(as_of), _is_late()).alias("late"),
    )
