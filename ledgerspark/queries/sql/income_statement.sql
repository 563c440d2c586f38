SELECT *,
       (receita - custo - despesa)::DECIMAL(28, 2) AS resultado,
       (sum(receita - custo - despesa)
            OVER (PARTITION BY empresa_id, year(mes) ORDER BY mes))::DECIMAL(28, 2) AS resultado_ano
FROM (
    SELECT empresa_id, mes,
           coalesce(sum(valor_pago) FILTER (tipo_categoria = 'RECEITA'),
                    0)::DECIMAL(28, 2) AS receita,
           coalesce(sum(valor_pago) FILTER (tipo_categoria = 'DESPESA' AND considera_custo_dre),
                    0)::DECIMAL(28, 2) AS custo,
           (coalesce(sum(valor_pago) FILTER (tipo_categoria = 'DESPESA'), 0)
                - custo)::DECIMAL(28, 2) AS despesa,
           (coalesce(sum(valor_pago), 0) - receita - custo - despesa)::DECIMAL(28, 2) AS sem_classe
    FROM categorized_installments
    WHERE mes IS NOT NULL
    GROUP BY empresa_id, mes
)
