"""Financial reports over the exported mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.ledger import EXPENSE, REVENUE
from ledgerspark.queries.context import TODAY, DataSource, read, read_all
from ledgerspark.reports import (
    aging,
    cash_flow,
    categories,
    income,
    installments,
    sales,
)
from ledgerspark.reports.installments import LISTING_LIMIT
from ledgerspark.tables import (
    ACCOUNTS,
    CATEGORIES,
    COST_CENTERS,
    INSTALLMENTS,
    REGISTRY,
    SALES,
    STAGING,
)


def cash_flow_daily(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return realized and planned inflow and outflow per tenant and day."""
    return cash_flow.cash_flow_daily(read(spark, data, INSTALLMENTS))


def cash_projection(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return daily cash flows and net amounts for the next 30 days."""
    return cash_flow.cash_projection(read(spark, data, INSTALLMENTS), as_of)


def cash_flow_series(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return daily cash flows for charting, with nulls replaced by zero."""
    return cash_flow.cash_flow_series(read(spark, data, INSTALLMENTS))


def running_balance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return daily cash flows with the cumulative realized balance."""
    return cash_flow.running_balance(read(spark, data, INSTALLMENTS))


def cash_flow_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each tenant's total cash flows and net amounts across all dates."""
    return cash_flow.cash_flow_totals(read(spark, data, INSTALLMENTS))


def account_balances(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return the balance of every bank and cash account."""
    return cash_flow.account_balances(
        *read_all(spark, data, ACCOUNTS, INSTALLMENTS), as_of
    )


def cash_shortfall(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Project whether and when each tenant runs out of cash in the next 90 days."""
    return cash_flow.cash_shortfall(
        *read_all(spark, data, INSTALLMENTS, ACCOUNTS), as_of
    )


def aging_receivables(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return open receivables by days past due."""
    return aging.aging_receivables(read(spark, data, INSTALLMENTS), as_of)


def staging_to_aging(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return open receivables by days past due, computed from the staged JSON."""
    return aging.aging_from_staging(read(spark, data, STAGING), as_of)


def aging_detail(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return aging for payables and receivables, in display order."""
    return aging.aging_detail(read(spark, data, INSTALLMENTS), as_of)


def aging_month_ends(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return overdue receivables at each of the last twelve month ends."""
    return aging.aging_month_ends(read(spark, data, INSTALLMENTS), as_of)


def delinquency_rate(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return the unpaid share of each month's receivables."""
    return aging.delinquency_rate(read(spark, data, INSTALLMENTS), as_of)


def top_debtors(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return each tenant's ten largest overdue debtors."""
    return aging.top_debtors(read(spark, data, INSTALLMENTS), as_of)


def kpi_summary(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return each tenant's KPIs and projected balance."""
    return installments.kpi_summary(
        *read_all(spark, data, REGISTRY, INSTALLMENTS), as_of
    )


def installment_detail(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return all installments with open balance, status and days past due."""
    return installments.installment_detail(read(spark, data, INSTALLMENTS), as_of)


def installments_recent(
    spark: SparkSession,
    data: DataSource,
    as_of: date = TODAY,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Return each tenant's latest ``limit`` installments by due date, for the dashboard listing."""
    return installments.installments_recent(
        read(spark, data, INSTALLMENTS), as_of, limit
    )


def installment_totals(
    spark: SparkSession, data: DataSource, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return payable and receivable totals for all installments and for the latest ``limit``."""
    return installments.installment_totals(read(spark, data, INSTALLMENTS), limit)


def settlement_period(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each tenant's collection and payment periods, in days."""
    return installments.settlement_period(read(spark, data, STAGING))


def approx_delay_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return approximate quantiles of payment delay, per tenant and across all tenants."""
    return installments.delay_quantiles(read(spark, data, INSTALLMENTS))


def income_trailing(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Return amounts paid in the last 30 days, by category."""
    return income.income_trailing(
        *read_all(spark, data, INSTALLMENTS, CATEGORIES), as_of
    )


def income_monthly(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return planned and realized amounts by due month and category."""
    return income.income_monthly(*read_all(spark, data, INSTALLMENTS, CATEGORIES))


def report_format(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the monthly income report formatted for the Brazilian locale."""
    return income.format_income(income_monthly(spark, data))


def category_ranking(
    spark: SparkSession,
    data: DataSource,
    kinds: Sequence[str] = (REVENUE, EXPENSE),
    top: int = 10,
) -> DataFrame:
    """Return each tenant's ``top`` categories for each type in ``kinds`` (case-insensitive)."""
    return income.category_ranking(
        *read_all(spark, data, INSTALLMENTS, CATEGORIES), kinds, top
    )


def income_statement(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return revenue, cost, expense and net income by month."""
    return income.income_statement(*read_all(spark, data, INSTALLMENTS, CATEGORIES))


def cost_center_monthly(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare planned and realized amounts by cost center, ledger side and month."""
    return income.cost_center_monthly(
        *read_all(spark, data, INSTALLMENTS, COST_CENTERS)
    )


def category_tree(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each category's root and depth, flagging broken parent references and cycles."""
    return categories.category_tree(read(spark, data, CATEGORIES))


def category_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each category with totals rolled up over its subtree."""
    return categories.category_rollup(*read_all(spark, data, CATEGORIES, INSTALLMENTS))


def sales_recent(
    spark: SparkSession, data: DataSource, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return each tenant's latest ``limit`` sales, for the dashboard listing."""
    return sales.sales_recent(read(spark, data, SALES), limit)


def sales_kpis(
    spark: SparkSession, data: DataSource, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return each tenant's sales KPIs for all sales and for the latest ``limit``."""
    return sales.sales_kpis(*read_all(spark, data, REGISTRY, SALES), limit)


def approx_customer_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return approximate distinct customer counts by tenant and month, with rollups over each."""
    return sales.customer_counts(read(spark, data, SALES))
