SELECT p.empresa_id, p.centro_custo_id, p.tipo,
       date_trunc('month', data_vencimento)::DATE AS mes,
       c.nome AS centro_nome,
       count(*) AS qtd_lancamentos,
       coalesce(sum(p.valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_realizado,
       (coalesce(sum(valor_pago), 0) - coalesce(sum(p.valor_previsto), 0))::DECIMAL(28, 2)
           AS diferenca
FROM fato_parcela p
LEFT JOIN dim_centro_custo c ON c.empresa_id = p.empresa_id AND c.centro_id = p.centro_custo_id
GROUP BY ALL
