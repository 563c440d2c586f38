SELECT empresa_id,
       sha256(last(nullif(access_token, '') ORDER BY granted_at, grant_id)) AS access_sha256,
       sha256(last(refresh_token ORDER BY granted_at, grant_id) FILTER (refresh_token <> ''))
           AS refresh_sha256,
       last(granted_at + to_seconds(coalesce(expires_in, 3600)) ORDER BY granted_at, grant_id)
           AS access_token_expira,
       bool_or(refresh_token_enc IS NOT NULL OR coalesce(refresh_token, '') <> '')
           AS tem_refresh_token
FROM token_grants
JOIN clientes ON id = empresa_id
GROUP BY empresa_id
