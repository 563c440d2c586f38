SELECT empresa_id,
       id_externo AS venda_id,
       f['numero'].whole::VARCHAR AS numero,
       f['data'].day AS data_venda,
       doc ->> '$.cliente.nome' AS cliente_nome,
       f['total'].amount AS valor_total,
       NULL::DECIMAL(18, 2) AS valor_desconto,
       doc ->> '$.situacao.nome' AS status,
       doc ->> '$.cliente.id' AS cliente_id,
       NULL::DECIMAL(18, 2) AS valor_pago,
       NULL::DECIMAL(18, 2) AS valor_aberto,
       NULL::DATE AS data_vencimento,
       f['data'].day AS data_competencia,
       NULL::VARCHAR AS categoria_principal,
       doc ->> '$.tipo' AS descricao
FROM staged_records
WHERE endpoint = 'vendas'
  AND NOT (f['numero'].bad_whole OR f['data'].bad_day OR f['total'].bad_amount)
