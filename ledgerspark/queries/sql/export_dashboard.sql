SELECT *
FROM (
    SELECT empresa_id,
           'kpis' AS section,
           unnest([1, 2, 3, 4, 5, 6]) AS row_no,
           unnest(['total_a_receber', 'total_recebido', 'total_a_pagar', 'total_pago',
                   'receber_vencido', 'saldo_projetado']) AS label,
           unnest([total_a_receber, total_recebido, total_a_pagar, total_pago,
                   receber_vencido, saldo_projetado]) AS amount
    FROM headline_figures
    UNION ALL
    SELECT empresa_id, 'aging_' || lower(tipo),
           (row_number() OVER (PARTITION BY empresa_id, tipo ORDER BY row_no))::INTEGER,
           faixa, saldo_aberto
    FROM aging_by_side
    WHERE tipo IN ('RECEBER', 'PAGAR')
    UNION ALL
    SELECT empresa_id, 'top_receitas', row_no, categoria, realizado
    FROM ranked_categories
    WHERE tipo_categoria = 'RECEITA'
)
WHERE empresa_id IN (SELECT id FROM clientes WHERE ativo)
