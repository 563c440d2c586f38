SELECT empresa_id,
       id_externo AS parcela_id,
       doc ->> '$._evento_id' AS evento_id,
       CASE doc ->> '$._evento_tipo' WHEN 'contas_pagar' THEN 'PAGAR'
                                     WHEN 'contas_receber' THEN 'RECEBER'
                                     ELSE coalesce(upper(doc ->> '$.tipo'), '') END AS tipo,
       f['numero'].whole AS numero,
       f['dataVencimento'].day AS data_vencimento,
       f['dataPagamento'].day AS data_pagamento,
       f['valor'].amount AS valor_previsto,
       f['valorPago'].amount AS valor_pago,
       coalesce(upper(doc ->> '$.status'), '') AS status,
       doc ->> '$.categoriaId' AS categoria_id,
       doc ->> '$.centroCustoId' AS centro_custo_id,
       doc ->> '$.contaFinanceiraId' AS conta_id,
       doc ->> '$.pessoaNome' AS pessoa_nome,
       doc ->> '$.descricao' AS descricao
FROM staged_records
WHERE endpoint = 'parcelas' AND evento_id IS NOT NULL
  AND NOT (f['numero'].bad_whole OR f['dataVencimento'].bad_day OR f['dataPagamento'].bad_day
           OR f['valor'].bad_amount OR f['valorPago'].bad_amount)
