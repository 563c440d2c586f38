WITH incoming AS (
    SELECT empresa_id,
           id_externo AS conta_id,
           doc ->> '$.nome' AS nome,
           doc ->> '$.tipo' AS tipo,
           f['saldo_inicial'].amount AS saldo_inicial,
           coalesce(f['ativo'].flag, true) AS ativo
    FROM staged_records
    WHERE endpoint = 'contas_financeiras'
      AND NOT (f['ativo'].bad_flag OR f['saldo_inicial'].bad_amount)
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM dim_conta_financeira ANTI JOIN incoming USING (empresa_id, conta_id)
