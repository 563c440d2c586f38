WITH incoming AS (
    SELECT s.empresa_id,
           id_externo AS venda_id,
           v.numero,
           f['data_competencia'].day AS data_venda,
           doc ->> '$.cliente.nome' AS cliente_nome,
           f['total'].amount AS valor_total,
           v.valor_desconto,
           coalesce(doc ->> '$.status_traduzido', doc ->> '$.status') AS status,
           doc ->> '$.cliente.id' AS cliente_id,
           f['pago'].amount AS valor_pago,
           f['nao_pago'].amount AS valor_aberto,
           f['data_vencimento'].day AS data_vencimento,
           f['data_competencia'].day AS data_competencia,
           doc ->> '$.categorias[0].nome' AS categoria_principal,
           doc ->> '$.descricao' AS descricao
    FROM staged_records s
    LEFT JOIN fato_venda v ON v.empresa_id = s.empresa_id AND v.venda_id = s.id_externo
    WHERE endpoint = 'vendas'
      AND NOT (f['data_competencia'].bad_day OR f['data_vencimento'].bad_day
               OR f['total'].bad_amount OR f['pago'].bad_amount OR f['nao_pago'].bad_amount)
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM fato_venda ANTI JOIN incoming USING (empresa_id, venda_id)
