SELECT empresa_id,
       id_externo AS parcela_id,
       id_externo AS evento_id,
       if(endpoint = 'contas_pagar', 'PAGAR', 'RECEBER') AS tipo,
       NULL::INTEGER AS numero,
       f['data_vencimento'].day AS data_vencimento,
       if(settled, f['data_alteracao'].day, NULL) AS data_pagamento,
       f['total'].amount AS valor_previsto,
       f['pago'].amount AS valor_pago,
       coalesce(doc ->> '$.status_traduzido', doc ->> '$.status') AS status,
       doc ->> '$.categorias[0].id' AS categoria_id,
       doc ->> '$.centros_de_custo[0].id' AS centro_custo_id,
       NULL::VARCHAR AS conta_id,
       doc ->> '$.cliente.nome' AS pessoa_nome,
       doc ->> '$.descricao' AS descricao
FROM (
    SELECT *,
           coalesce(f['pago'].unrounded > 0 AND f['pago'].unrounded >= f['total'].unrounded, false)
               AS settled
    FROM staged_records
    WHERE endpoint IN ('contas_pagar', 'contas_receber')
)
WHERE NOT (f['total'].bad_amount OR f['pago'].bad_amount OR f['data_vencimento'].bad_day
           OR (settled AND f['data_alteracao'].bad_day))
