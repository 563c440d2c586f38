SELECT empresa_id, endpoint, id_externo,
       doc ->> '$.nome' AS nome,
       if(endpoint = 'categorias', upper(doc ->> '$.tipo'), doc ->> '$.tipo') AS tipo,
       if(endpoint = 'categorias', NULL, f['saldoInicial'].amount) AS saldo_inicial,
       coalesce(f['ativo'].flag, true) AS ativo
FROM staged_records
WHERE NOT f['ativo'].bad_flag
  AND (endpoint = 'categorias'
       OR (endpoint = 'contas_financeiras' AND NOT f['saldoInicial'].bad_amount))
