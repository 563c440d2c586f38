"""Tests for approximate aggregations against exact results, and for models on holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ledgerspark.models import cash_forecast, categorizer, counterparties, late_payment
from ledgerspark.queries import estimates, finance
from ledgerspark.queries.context import TODAY, read
from ledgerspark.reports.sales import customer_counts
from ledgerspark.tables import INSTALLMENTS, SALES
from tests import brute_force as brute
from tests.helpers import assert_same_rows, make_dataframe, rows, values

CUTOFF = date(2024, 1, 1)


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def make_installments_df(spark, records, **defaults):
    with_ids = (
        {"parcela_id": str(index), **record} for index, record in enumerate(records)
    )
    return make_dataframe(
        spark, INSTALLMENTS, with_ids, empresa_id="T", tipo="RECEBER", **defaults
    )


def test_approx_customer_counts_are_within_tolerance(spark, export):
    groups = defaultdict(list)
    for sale in brute.load(export, "fato_venda"):
        if sale["data_venda"] and sale["cliente_id"] is not None:
            for tenant in (sale["empresa_id"], None):
                for month in (sale["data_venda"].replace(day=1), None):
                    groups[tenant, month].append(
                        (sale["empresa_id"], sale["cliente_id"])
                    )
    estimated = values(finance.approx_customer_counts(spark, export))
    assert len(estimated) == len(groups)
    for tenant, month, count, approx_customers in estimated:
        exact_customers = len(set(groups[tenant, month]))
        assert count == len(groups[tenant, month])
        assert abs(approx_customers - exact_customers) <= max(2, 0.05 * exact_customers)


def test_approx_customer_counts_are_within_tolerance_for_large_tenant(spark):
    sales_df = spark.range(400_000).selectExpr(
        "'T' AS empresa_id",
        "date_add(DATE '2024-01-01', int(id % 60)) AS data_venda",
        "string(id DIV 2) AS cliente_id",
    )
    _, _, count, approx_customers = values(customer_counts(sales_df))[0]
    assert (count, approx_customers) == (400_000, pytest.approx(200_000, rel=0.03))


def test_approx_delay_quantiles_are_within_rank_error(spark, export):
    groups = defaultdict(list)
    for row in brute.load(export, "fato_parcela"):
        if row["data_pagamento"] and row["data_vencimento"]:
            for tenant in (row["empresa_id"], None):
                groups[tenant, row["tipo"]].append(
                    (row["data_pagamento"] - row["data_vencimento"]).days
                )
    estimated = values(finance.approx_delay_quantiles(spark, export))
    assert len(estimated) == len(groups)
    for tenant, installment_type, count, *quantiles, max_delay in estimated:
        delays = sorted(groups[tenant, installment_type])
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_risk_auc_and_calibration_on_holdout_receivables(spark, sample):
    holdout = values(
        estimates.late_payment_risk(spark, sample).dropna(), "risk", "late"
    )
    on_time = [risk for risk, late in holdout if not late]
    doubled_ranks = [
        bisect_left(on_time, r) + bisect_right(on_time, r)
        for r, late in holdout
        if late
    ]
    assert mean(doubled_ranks) / 2 / len(on_time) > 0.7
    assert mean(risk - late for risk, late in holdout) == pytest.approx(0, abs=0.05)


def test_risk_is_a_probability_without_target_leakage(spark, odd_export):
    installments_df = read(spark, odd_export, INSTALLMENTS)
    before_cutoff = F.col("data_vencimento") < CUTOFF
    masked_df = installments_df.withColumns(
        {c: F.when(before_cutoff, F.col(c)) for c in ("data_pagamento", "valor_pago")}
    )
    with_outcomes, without_outcomes = (
        rows(late_payment.late_payment_risk(df, CUTOFF, TODAY).drop("late"))
        for df in (installments_df, masked_df)
    )
    assert_same_rows(with_outcomes, without_outcomes)
    assert without_outcomes and all(0 < row["risk"] < 1 for row in without_outcomes)


def test_risk_defaults_to_one_half_without_history(spark):
    scored_df = late_payment.late_payment_risk(
        make_installments_df(spark, [{"data_vencimento": TODAY}]), CUTOFF, TODAY
    )
    assert values(scored_df, "risk", "late") == [(0.5, None)]


def teaches(row) -> bool:
    due_date = row["data_vencimento"]
    return (
        row["categoria_id"] is not None and due_date is not None and due_date < CUTOFF
    )


def test_category_suggestions_outperform_majority_class_baseline(spark, sample):
    facts = {
        (r["empresa_id"], r["parcela_id"]): r
        for r in brute.load(sample, "fato_parcela")
    }
    category_counts = defaultdict(Counter)
    for row in filter(teaches, facts.values()):
        category_counts[row["empresa_id"], row["tipo"]][row["categoria_id"]] += 1
    majority = {
        key: counts.most_common(1)[0][0] for key, counts in category_counts.items()
    }
    holdout = values(estimates.category_suggestion(spark, sample).dropna())
    accuracy = mean(actual == suggested for _, _, actual, suggested in holdout)
    baseline = mean(
        actual == majority.get((t, facts[t, p]["tipo"])) for t, p, actual, _ in holdout
    )
    assert accuracy > baseline + 0.25


def test_non_training_rows_of_known_tenant_get_one_of_its_categories(spark, odd_export):
    facts = brute.load(odd_export, "fato_parcela")
    categories_by_tenant = defaultdict(set)
    for row in filter(teaches, facts):
        categories_by_tenant[row["empresa_id"]].add(row["categoria_id"])
    suggestions = values(
        estimates.category_suggestion(spark, odd_export).drop("categoria_id")
    )
    assert [
        (tenant, installment_id) for tenant, installment_id, _ in suggestions
    ] == sorted(
        (r["empresa_id"], r["parcela_id"])
        for r in facts
        if r["empresa_id"] in categories_by_tenant and not teaches(r)
    )
    assert all(
        category in categories_by_tenant[tenant] for tenant, _, category in suggestions
    )

    training_label = F.when(F.col("data_vencimento") < CUTOFF, F.col("categoria_id"))
    masked_df = read(spark, odd_export, INSTALLMENTS).withColumns(
        {"categoria_id": training_label, "descricao": F.upper("descricao")}
    )
    assert (
        values(categorizer.suggest_categories(masked_df, CUTOFF).drop("categoria_id"))
        == suggestions
    )


def test_forecast_shifts_cash_flows_by_counterparty_payment_delay(spark):
    due_date = date(2023, 1, 1)
    days = timedelta(days=1)
    history = [
        {"data_vencimento": due_date, "data_pagamento": due_date + 14 * days}
    ] * 1600
    history += [{"data_vencimento": due_date, "valor_previsto": 1}] * 390
    upcoming = {
        "data_vencimento": TODAY + days,
        "valor_previsto": 2200,
        "valor_pago": 200,
    }
    new_payer = {
        "pessoa_nome": "New",
        "data_vencimento": TODAY + 22 * days,
        "valor_previsto": 100,
    }
    scheduled_payment = {
        "tipo": "PAGAR",
        "data_pagamento": TODAY + 7 * days,
        "valor_pago": 50,
    }
    future_records = [
        upcoming,
        upcoming | {"status": "Cancelado "},
        new_payer,
        scheduled_payment,
    ]
    df = make_installments_df(spark, history + future_records, pessoa_nome="Slow")
    weeks = rows(cash_forecast.cash_forecast(df, TODAY, weeks=4).orderBy("week_no"))
    assert [week["semana"] for week in weeks] == [
        TODAY + n * days for n in (1, 8, 15, 22)
    ]
    assert [week["entrada_a_vencer"] for week in weeks] == [2000, 0, 0, 100]
    assert [week["entrada_esperada"] for week in weeks] == [9, 0, 1600, 90]
    assert [week["saida_esperada"] for week in weeks] == [50, 0, 0, 0]
    assert [week["saldo_acumulado"] for week in weeks] == [-41, -41, 1559, 1649]


@pytest.mark.parametrize("delay", [-60, 400, 3000])
def test_forecast_applies_extreme_historical_delays(spark, delay):
    due_date = date(2010, 1, 1)
    offset = timedelta(days=delay)
    history = [{"data_vencimento": due_date, "data_pagamento": due_date + offset}] * 990
    unpaid = {
        "data_vencimento": TODAY + timedelta(days=3) - offset,
        "valor_previsto": 1000,
    }
    df = make_installments_df(
        spark, [*history, unpaid, {"valor_previsto": 70}], pessoa_nome="Steady"
    )
    (week,) = rows(cash_forecast.cash_forecast(df, TODAY, weeks=1))
    assert week["entrada_esperada"] >= 990
    assert (week["entrada_sem_data"], week["saida_sem_data"]) == (70, 0)


def test_forecast_outperforms_due_date_baseline_on_holdout_quarter(spark, sample):
    no_outliers_df = read(spark, sample, INSTALLMENTS).where("valor_previsto < 1e6")
    weekly_df = (
        cash_forecast.backtest(no_outliers_df, date(2023, 12, 31))
        .groupBy("week_no")
        .sum()
    )
    errors = {
        kind: sum(
            abs(w[f"sum(entrada_{kind})"] - w["sum(entrada_realizada)"])
            for w in rows(weekly_df)
        )
        for kind in ("esperada", "a_vencer")
    }
    assert errors["esperada"] < errors["a_vencer"]


def test_forecast_has_lower_squared_error_than_due_date_baseline_for_most_tenants(
    spark, sample
):
    error_reduction = defaultdict(int)
    weeks_with_payments = Counter()
    for week in rows(estimates.cash_forecast_backtest(spark, sample)):
        for flow in ("entrada", "saida"):
            baseline, forecast = (
                week[f"{flow}_{kind}"] for kind in ("a_vencer", "esperada")
            )
            actual = week[f"{flow}_realizada"]
            error_reduction[week["empresa_id"]] += (baseline - actual) ** 2 - (
                forecast - actual
            ) ** 2
            weeks_with_payments[week["empresa_id"]] += actual != 0
    assert (
        mean(reduction > 0 for reduction in error_reduction.values() if reduction) > 0.5
    )
    assert (
        mean(
            error_reduction[tenant] > 0
            for tenant, n in weeks_with_payments.items()
            if n >= 10
        )
        > 0.7
    )


def test_matching_rules_group_name_variants_without_false_merges(spark):
    groups = [
        ["Águia Têxtil S.A.", "ÁGUIA  TEXTIL SA ", "aguia textil"],
        ["Novo Nome Ltda", "Nome Antigo Ltda", "nome antigo"],
        ["Sol Ltda"],
        ["Sol ME"],
        ["Sol"],
        ["Aguia Textis S.A."],
    ]
    receivables = [
        {"pessoa_nome": name} for name in [*sum(groups, []), groups[0][0], None, " "]
    ]
    receivables.append({"empresa_id": "other", "pessoa_nome": "AGUIA TEXTIL"})
    sales = [
        {"cliente_nome": name}
        for name in ("Novo Nome Ltda", "Novo Nome Ltda", "Nome Antigo Ltda")
    ]
    matches_df = counterparties.match_counterparties(
        make_installments_df(spark, receivables, valor_previsto=10, status="ABERTA"),
        make_dataframe(
            spark, SALES, sales, empresa_id="T", cliente_id="7", valor_total=1
        ),
    )
    actual_groups = defaultdict(set)
    for counterparty_id, label, name in values(
        matches_df, "counterparty_id", "counterparty", "nome"
    ):
        actual_groups[counterparty_id, label].add(name)
    assert actual_groups.pop((None, None)) == {None, " "}
    assert {label: names for (_, label), names in actual_groups.items()} == {
        names[0]: set(names) for names in [*groups, ["AGUIA TEXTIL"]]
    }
    balances_df = counterparties.counterparty_balances(matches_df).where(
        "qtd_vendas > 0"
    )
    assert values(
        balances_df, "counterparty", "spellings", "saldo_a_receber", "receita"
    ) == [("Novo Nome Ltda", 3, 30, 3)]


def test_name_matching_resolves_customers_without_ids(spark, sample):
    sales_df = read(spark, sample, SALES)
    masked_df = sales_df.withColumn("cliente_id", F.lit(None).cast("string"))
    matches_df = counterparties.match_counterparties(
        read(spark, sample, INSTALLMENTS), masked_df
    )
    assert values(matches_df.agg(F.sum("receita"))) == values(
        sales_df.agg(F.sum("valor_total"))
    )
    ground_truth_df = sales_df.selectExpr(
        "empresa_id", "cliente_nome AS nome", "cliente_id"
    )
    joined_df = ground_truth_df.join(matches_df, ["empresa_id", "nome"]).dropna()
    pairs = set(values(joined_df, "counterparty_id", "empresa_id", "cliente_id"))
    assert len({pair[0] for pair in pairs}) / len(pairs) > 0.99
    assert len({pair[1:] for pair in pairs}) / len(pairs) > 0.99
