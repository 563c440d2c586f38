SELECT empresa_id,
       id_externo AS venda_id,
       doc ->> '$.numero' AS numero,
       f['dataVenda'].day AS data_venda,
       doc ->> '$.clienteNome' AS cliente_nome,
       f['valorTotal'].amount AS valor_total,
       f['valorDesconto'].amount AS valor_desconto,
       coalesce(upper(doc ->> '$.status'), '') AS status
FROM staged_records
WHERE endpoint = 'vendas'
  AND NOT (f['dataVenda'].bad_day OR f['valorTotal'].bad_amount OR f['valorDesconto'].bad_amount)
