WITH measured AS (
    SELECT *, valor_previsto - coalesce(valor_pago, 0) AS balance,
           CASE tipo WHEN 'RECEBER' THEN 1 WHEN 'PAGAR' THEN -1 ELSE 0 END AS sign,
           status NOT IN ('PAGA', 'CANCELADA') AS is_open,
           DATE '2024-03-31' - data_vencimento AS late
    FROM fato_parcela
), totals (view_name, empresa_id, row_count, previsto, realizado, aberto) AS (
    SELECT 'vw_resumo_financeiro', empresa_id, 1, sum(sign * valor_previsto::DECIMAL(28, 2)),
           sum(sign * valor_pago::DECIMAL(28, 2)),
           coalesce(sum(sign * balance::DECIMAL(28, 2)) FILTER (is_open AND late > 0), 0)
    FROM measured GROUP BY empresa_id
    UNION ALL
    SELECT 'vw_fluxo_caixa', empresa_id, count(*), sum(entrada_prevista - saida_prevista),
           sum(entrada_realizada - saida_realizada), NULL
    FROM flow_series GROUP BY empresa_id
    UNION ALL
    SELECT 'vw_dre_categoria', empresa_id, count(*), sum(valor_previsto), sum(valor_realizado), NULL
    FROM monthly_income GROUP BY empresa_id
    UNION ALL
    SELECT 'vw_aging_detalhado', empresa_id, count(*), sum(valor_previsto), sum(valor_pago),
           coalesce(sum(saldo_aberto), 0)
    FROM aging_by_side GROUP BY empresa_id
    UNION ALL
    SELECT 'vw_fato_parcela', empresa_id, count(*), sum(valor_previsto), sum(valor_pago),
           coalesce(sum(balance), 0)
    FROM measured GROUP BY empresa_id
)
SELECT view_name, empresa_id, row_count, coalesce(previsto, 0)::DECIMAL(28, 2) AS previsto,
       coalesce(realizado, 0)::DECIMAL(28, 2) AS realizado, aberto::DECIMAL(28, 2) AS aberto
FROM totals
