"""Forecast weekly cash inflows and outflows from open installments.

Installments are rarely paid on their due date, and some are never paid. The delay depends mostly
on the payer, so counterparties are bucketed by their historical late rate (the ``habit`` column).
For each ledger side and lateness bucket, a Kaplan-Meier curve estimates the probability of being
unpaid a given number of days after the due date, treating open installments as right-censored.
Each open balance is then allocated to future weeks, conditional on its current days past due.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import (
    PAID,
    PAYABLE,
    RECEIVABLE,
    counterparty_key,
    days_past_due,
    is_ledger_side,
    open_balance,
)
from ledgerspark.functions.money import cast_to_total_type, or_zero, total
from ledgerspark.operators.frames import lookup_join, alias_columns, union_all
from ledgerspark.session import checkpoint
from ledgerspark.tables import TENANT

NUM_LATENESS_BUCKETS = 6

_SIDES = (RECEIVABLE, PAYABLE)
_COUNTERPARTY_KEYS = (TENANT, "tipo", "counterparty")
_CURVE_KEYS = ("tipo", "habit")
_PRIOR_ON_TIME_PAYMENTS = 9


def _is_outstanding() -> Column:
    """Check whether payment is still expected, allowing for variant closed-status spellings."""
    status = F.upper(F.trim(F.coalesce("status", F.lit(""))))
    is_closed = (status == PAID) | status.startswith("CANCELAD")
    return F.col("data_pagamento").isNull() & ~is_closed & (open_balance() > 0)


def _lateness_bucket(num_observed: Column, num_late: Column) -> Column:
    """Bucket the smoothed late rate: 0 is the most punctual, and no history maps to the middle."""
    return F.floor(
        NUM_LATENESS_BUCKETS * (or_zero(num_late) + 1) / (or_zero(num_observed) + 2)
    ).alias("habit")


@dataclass(frozen=True)
class DelayModel:
    """Payment delay model with one survival curve per ledger side and lateness bucket.

    ``records`` holds each counterparty's observed and late installment counts. ``steps`` has a row
    for every observed delay, uncapped, with the log of the fraction of at-risk installments that
    remained unpaid on that ``day``.
    """

    records: DataFrame
    steps: DataFrame

    @classmethod
    def fit(cls, installments: DataFrame, as_of: date) -> DelayModel:
        """Fit on payments up to ``as_of``, censoring the remaining installments at that date."""
        is_paid = F.col("data_pagamento") <= as_of
        delay_days = days_past_due(
            F.when(is_paid, F.col("data_pagamento")).otherwise(as_of)
        )
        outcome_columns = {
            "day": delay_days,
            "paid": is_paid.eqNullSafe(True),
            "is_late": (delay_days > 0).cast("int"),
            "is_known": (is_paid | (delay_days > 0)).eqNullSafe(True).cast("int"),
        }
        delay_counts = checkpoint(
            installments.where(F.col("data_pagamento").isNotNull() | _is_outstanding())
            .groupBy(
                TENANT, "tipo", counterparty_key(), *alias_columns(outcome_columns)
            )
            .count()
        )
        history = delay_counts.groupBy(*_COUNTERPARTY_KEYS).agg(
            F.expr("sum(is_known * count) AS seen"),
            F.expr("sum(is_late * count) AS late"),
        )
        # Use leave-one-out bucketing, since target leakage would make the curves overconfident.
        bucket = _lateness_bucket(F.expr("seen - is_known"), F.expr("late - is_late"))
        bucketed = lookup_join(delay_counts, history, _COUNTERPARTY_KEYS).select(
            "tipo", bucket, "day", "paid", "count"
        )
        return cls(history, _kaplan_meier_steps(bucketed))

    def expected_payments(
        self, outstanding: DataFrame, as_of: date, weeks: int
    ) -> DataFrame:
        """Return ``due`` balances and weekly ``expected`` amounts per tenant, side and due date."""
        bucket = _lateness_bucket(F.col("seen"), F.col("late"))
        balances = checkpoint(
            lookup_join(
                outstanding.select("*", counterparty_key()),
                self.records,
                _COUNTERPARTY_KEYS,
            )
            .groupBy(
                TENANT,
                "tipo",
                bucket,
                "data_vencimento",
                days_past_due(as_of).alias("waited"),
            )
            .agg(total(open_balance()).alias("due"))
        )
        cohort_keys = [*_CURVE_KEYS, "waited"]
        probabilities = self._weekly_chances(
            balances.select(*cohort_keys).distinct(), weeks
        )
        return (
            lookup_join(balances, probabilities, cohort_keys, "inner")
            .select(*balances.columns, F.inline("chances"))
            .withColumn(
                "expected", (F.col("due") * F.col("chance")).cast("decimal(32,6)")
            )
        )

    def _weekly_chances(self, cohorts: DataFrame, weeks: int) -> DataFrame:
        """Compute weekly payment probabilities for each curve and days past due (``waited``).

        Week boundaries are unioned with the curve's steps, and a running sum evaluates the curve at
        each boundary. Both have at most a few rows per calendar day, regardless of ledger size.
        """
        week = F.explode(F.sequence(F.lit(0), F.lit(weeks)))
        week_boundaries = cohorts.withColumn("week_no", week).withColumn(
            "day", F.expr("waited + 7 * week_no")
        )
        log_survival = or_zero(
            F.sum("log_stayed").over(Window.partitionBy(*_CURVE_KEYS).orderBy("day"))
        )
        week_window = Window.partitionBy(*cohorts.columns).orderBy("week_no")
        unpaid_probability = F.exp(F.col("curve") - F.first("curve").over(week_window))
        return (
            union_all([self.steps, week_boundaries])
            .withColumn("curve", log_survival)
            .where(F.col("week_no").isNotNull())
            .withColumn("unpaid", unpaid_probability)
            .withColumn("chance", F.lag("unpaid").over(week_window) - F.col("unpaid"))
            .where(F.col("week_no") > 0)
            .groupBy(*cohorts.columns)
            .agg(F.collect_list(F.struct("week_no", "chance")).alias("chances"))
        )


def _kaplan_meier_steps(observations: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier steps from the installments ``paid`` or censored on each ``day``."""
    # A prior of on-time payments pulls the forecast toward the due dates when history is sparse.
    # Adding one to the at-risk count keeps the survival curve above zero.
    prior_counts = observations.sparkSession.range(
        NUM_LATENESS_BUCKETS, numPartitions=1
    ).select(
        F.explode(F.lit(list(_SIDES))).alias("tipo"),
        F.col("id").alias("habit"),
        *alias_columns(
            {
                "day": F.lit(0),
                "paid": F.lit(True),
                "count": F.lit(_PRIOR_ON_TIME_PAYMENTS),
            }
        ),
    )
    by_day = union_all([observations, prior_counts]).groupBy(*_CURVE_KEYS, "day")
    counts = by_day.agg(
        F.sum("count").alias("left"), F.expr("sum(IF(paid, count, 0)) AS paid")
    )
    at_risk = (
        F.sum("left").over(Window.partitionBy(*_CURVE_KEYS).orderBy(F.desc("day"))) + 1
    )
    return counts.select(
        *_CURVE_KEYS, "day", F.log1p(-F.col("paid") / at_risk).alias("log_stayed")
    )


def _explode_weeks(weeks: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(weeks)))


def _week_offset(date_column: str, as_of: date) -> Column:
    return F.ceil(F.datediff(date_column, F.lit(as_of)) / 7)


def cash_forecast(installments: DataFrame, as_of: date, weeks: int = 13) -> DataFrame:
    """Forecast weekly cash flow after ``as_of`` for every tenant with an outstanding balance.

    ``*_esperada`` is the forecast, and ``*_a_vencer`` is the amount contractually due that week.
    Payments already booked for a future date are treated as certain. Open balances without a due
    date cannot be assigned to a week, so each row shows the tenant's total as ``*_sem_data``.
    """
    ledger = installments.where(F.col("tipo").isin(*_SIDES))
    dated = ledger.where(F.col("data_vencimento").isNotNull())
    week = F.col("week_no")
    predicted = (
        DelayModel.fit(dated, as_of)
        .expected_payments(dated.where(_is_outstanding()), as_of, weeks)
        .withColumn(
            "due", F.when(_week_offset("data_vencimento", as_of) == week, F.col("due"))
        )
    )
    booked = (
        ledger.where(F.col("data_pagamento") > as_of)
        .groupBy(TENANT, "tipo", _week_offset("data_pagamento", as_of).alias("paid_in"))
        .agg(total("valor_pago").alias("amount"))
        .withColumn("week_no", _explode_weeks(weeks))
        .withColumn("expected", F.when(F.col("paid_in") == week, F.col("amount")))
    )
    undated = (
        ledger.where(F.col("data_vencimento").isNull() & _is_outstanding())
        .groupBy(TENANT, "tipo")
        .agg(total(open_balance()).alias("undated"))
        .withColumn("week_no", _explode_weeks(weeks))
    )
    inflow, outflow = (total("expected", is_ledger_side(side)) for side in _SIDES)
    cumulative_window = Window.partitionBy(TENANT).orderBy("week_no")
    return (
        union_all([predicted, booked, undated])
        .groupBy(TENANT, week, F.date_add(F.lit(as_of), 7 * week - 6).alias("semana"))
        .agg(
            inflow.alias("entrada_esperada"),
            outflow.alias("saida_esperada"),
            total("due", is_ledger_side(RECEIVABLE)).alias("entrada_a_vencer"),
            total("due", is_ledger_side(PAYABLE)).alias("saida_a_vencer"),
            total("undated", is_ledger_side(RECEIVABLE)).alias("entrada_sem_data"),
            total("undated", is_ledger_side(PAYABLE)).alias("saida_sem_data"),
            cast_to_total_type(inflow - outflow).alias("saldo"),
        )
        .withColumn(
            "saldo_acumulado",
            cast_to_total_type(F.sum("saldo").over(cumulative_window)),
        )
    )


def backtest(
    installments: DataFrame,
    as_of: date,
    weeks: int = 13,
    issues: DataFrame | None = None,
) -> DataFrame:
    """Return the forecast as of a past date alongside the actual amounts (``*_realizada``).

    Installments paid after ``as_of`` are reopened so their payments do not leak into the forecast.
    Installments issued after that date, according to ``issues``, are excluded entirely.
    """
    if issues is not None:
        issued_later = issues.where(F.col("data_emissao") > as_of)
        installments = installments.join(
            issued_later, [TENANT, "parcela_id"], "left_anti"
        )
    is_paid_later = F.col("data_pagamento") > as_of
    masked_columns = ("data_pagamento", "valor_pago", "status")
    snapshot = installments.withColumns(
        {
            column: F.when(is_paid_later, None).otherwise(F.col(column))
            for column in masked_columns
        }
    )
    actuals = (
        installments.where(is_paid_later & F.col("data_vencimento").isNotNull())
        .groupBy(TENANT, _week_offset("data_pagamento", as_of).alias("week_no"))
        .agg(
            total("valor_pago", is_ledger_side(RECEIVABLE)).alias("entrada_realizada"),
            total("valor_pago", is_ledger_side(PAYABLE)).alias("saida_realizada"),
        )
    )
    forecast = cash_forecast(snapshot, as_of, weeks).drop("saldo", "saldo_acumulado")
    return forecast.join(actuals, [TENANT, "week_no"], "left").fillna(0)
