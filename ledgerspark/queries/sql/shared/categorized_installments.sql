SELECT p.*,
       date_trunc('month', p.data_vencimento)::DATE AS mes,
       c.categoria_id IS NOT NULL AS matched,
       c.nome AS categoria,
       c.tipo AS tipo_categoria,
       c.considera_custo_dre
FROM fato_parcela p
LEFT JOIN dim_categoria c ON c.empresa_id = p.empresa_id AND c.categoria_id = p.categoria_id
