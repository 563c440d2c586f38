SELECT c.empresa_id, c.categoria_id, c.nome,
       count(DISTINCT a.categoria_id) AS qtd_categorias,
       count(parcela_id) AS qtd_lancamentos,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_realizado,
       coalesce(sum(valor_pago) FILTER (a.categoria_id = ancestor), 0)::DECIMAL(28, 2)
           AS realizado_proprio
FROM dim_categoria c
JOIN category_ancestors a ON a.empresa_id = c.empresa_id AND a.ancestor = c.categoria_id
LEFT JOIN fato_parcela p ON p.empresa_id = a.empresa_id AND p.categoria_id = a.categoria_id
GROUP BY ALL
