SELECT object_name, empresa_id, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'dim_categoria' AS object_name, empresa_id, NULL AS amount FROM dim_categoria
    UNION ALL
    SELECT 'dim_centro_custo', empresa_id, NULL FROM dim_centro_custo
    UNION ALL
    SELECT 'dim_conta_financeira', empresa_id, coalesce(saldo_inicial, 0) FROM dim_conta_financeira
    UNION ALL
    SELECT 'fato_parcela', empresa_id, coalesce(valor_previsto, 0) FROM fato_parcela
    UNION ALL
    SELECT 'fato_venda', empresa_id, coalesce(valor_total, 0) FROM fato_venda
    UNION ALL
    SELECT 'vw_fluxo_caixa_diario', empresa_id, coalesce(entrada_realizada, 0) FROM daily_flows
    UNION ALL
    SELECT 'vw_aging_receber', empresa_id, saldo_aberto FROM aging_by_side WHERE tipo = 'RECEBER'
)
GROUP BY ALL
