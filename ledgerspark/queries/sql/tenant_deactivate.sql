SELECT id, nome,
       ativo AND empresa_id IS NULL AS ativo,
       sync_ativo,
       if(empresa_id IS NULL, atualizado_em, TIMESTAMPTZ '2024-03-31 12:00:00+00') AS atualizado_em
FROM clientes
LEFT JOIN (SELECT DISTINCT empresa_id FROM tenant_requests WHERE acao = 'deactivate')
    ON empresa_id = id
