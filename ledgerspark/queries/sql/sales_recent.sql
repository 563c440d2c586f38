SELECT empresa_id, venda_id, numero, data_venda, cliente_nome,
       coalesce(valor_total, 0) AS valor_total,
       status, descricao, row_no
FROM ranked_sales
WHERE row_no <= 500
