SELECT empresa_id, mes, tipo_categoria, categoria,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_realizado,
       count(*) AS qtd_lancamentos,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY mes DESC NULLS FIRST, tipo_categoria NULLS LAST,
                                    categoria NULLS LAST))::INTEGER AS row_no
FROM categorized_installments
GROUP BY empresa_id, mes, tipo_categoria, categoria
