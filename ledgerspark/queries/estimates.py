"""Queries that train and apply models on the exported mart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.models import cash_forecast as forecast
from ledgerspark.models import categorizer, counterparties, late_payment
from ledgerspark.queries.context import TODAY, DataSource, open_tables, read, read_all
from ledgerspark.tables import INSTALLMENT_ISSUES, INSTALLMENTS, SALES


def _month_start(as_of: date, months_back: int) -> date:
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def late_payment_risk(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Score late-payment risk for receivables due in the last three full months or later."""
    ledger = read(spark, data, INSTALLMENTS)
    return late_payment.late_payment_risk(ledger, _month_start(as_of, 3), as_of)


def category_suggestion(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Suggest categories for installments.

    Covers uncategorized installments and those due in the last two full months or later.
    """
    ledger = read(spark, data, INSTALLMENTS)
    return categorizer.suggest_categories(ledger, _month_start(as_of, 2))


def cash_forecast(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Forecast cash inflow and outflow for each of the next 13 weeks."""
    return forecast.cash_forecast(read(spark, data, INSTALLMENTS), as_of)


def cash_forecast_backtest(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Backtest the forecast from 13 weeks before ``as_of`` against actual payments."""
    source = open_tables(spark, data)
    issues = source.read(INSTALLMENT_ISSUES) if source.has(INSTALLMENT_ISSUES) else None
    return forecast.backtest(
        source.read(INSTALLMENTS), as_of - timedelta(weeks=13), issues=issues
    )


def counterparty_matching(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resolve each name variant in installments and sales to its canonical counterparty."""
    return counterparties.match_counterparties(
        *read_all(spark, data, INSTALLMENTS, SALES)
    )


def counterparty_balances(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate open balances and revenue per counterparty across all its name variants."""
    return counterparties.counterparty_balances(counterparty_matching(spark, data))
