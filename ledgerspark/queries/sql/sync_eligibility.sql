SELECT DISTINCT request_id, empresa_id,
       CASE WHEN id IS NULL THEN 'unknown'
            WHEN NOT ativo THEN 'inactive'
            WHEN refresh_token_enc IS NULL THEN 'no_token'
            ELSE 'accepted' END AS outcome
FROM tenant_requests
LEFT JOIN clientes ON id = empresa_id
WHERE acao = 'sync'
