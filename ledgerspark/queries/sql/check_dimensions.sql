SELECT empresa_id, column_name, missing_id,
       count(*) AS qtd_parcelas,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto
FROM (
    SELECT empresa_id, 'categoria_id' AS column_name, categoria_id AS missing_id, valor_previsto
    FROM fato_parcela ANTI JOIN dim_categoria USING (empresa_id, categoria_id)
    UNION ALL
    SELECT p.empresa_id, 'centro_custo_id', centro_custo_id, valor_previsto
    FROM fato_parcela p
    ANTI JOIN dim_centro_custo c ON c.empresa_id = p.empresa_id AND centro_id = centro_custo_id
    UNION ALL
    SELECT empresa_id, 'conta_id', conta_id, valor_previsto
    FROM fato_parcela ANTI JOIN dim_conta_financeira USING (empresa_id, conta_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
