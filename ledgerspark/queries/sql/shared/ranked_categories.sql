SELECT empresa_id, tipo_categoria,
       (row_number() OVER (PARTITION BY empresa_id, tipo_categoria
                           ORDER BY sum(valor_pago) DESC NULLS LAST,
                                    i.categoria NULLS LAST))::INTEGER AS row_no,
       coalesce(nullif(i.categoria, ''), '(sem categoria)') AS categoria,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS realizado,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS previsto
FROM categorized_installments i
WHERE tipo_categoria IN ('RECEITA', 'DESPESA')
GROUP BY empresa_id, tipo_categoria, i.categoria
QUALIFY row_no <= 10
