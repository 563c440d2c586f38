WITH figures AS (
    SELECT empresa_id, last_row,
           count(*) AS sales,
           coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS revenue,
           (((abs(revenue) * 200)::HUGEINT + sales) // (2 * sales))::DECIMAL(28, 0)
               * sign(revenue) * 0.01 AS ticket,
           count(*) FILTER (upper(status) = 'APROVADO') AS approved
    FROM (SELECT *, unnest([500, NULL]) AS last_row FROM ranked_sales)
    WHERE last_row IS NULL OR row_no <= last_row
    GROUP BY empresa_id, last_row
)
SELECT empresa_id,
       coalesce(overall.sales, 0) AS qtd_vendas,
       coalesce(overall.revenue, 0) AS receita_bruta,
       coalesce(overall.ticket, 0)::DECIMAL(18, 2) AS ticket_medio,
       coalesce(overall.approved, 0) AS qtd_aprovadas,
       coalesce(listed.sales, 0) AS listed_vendas,
       coalesce(listed.revenue, 0) AS listed_receita,
       coalesce(listed.ticket, 0)::DECIMAL(18, 2) AS listed_ticket,
       coalesce(listed.approved, 0) AS listed_aprovadas
FROM (SELECT id AS empresa_id FROM clientes UNION SELECT empresa_id FROM fato_venda)
LEFT JOIN (SELECT * FROM figures WHERE last_row IS NULL) overall USING (empresa_id)
LEFT JOIN (SELECT * FROM figures WHERE last_row = 500) listed USING (empresa_id)
