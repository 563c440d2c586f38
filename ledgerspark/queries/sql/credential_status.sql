SELECT id, access_token_expira,
       CASE WHEN access_token_enc IS NOT NULL
                 AND access_token_expira > TIMESTAMPTZ '2024-03-31 12:01:00+00' THEN 'usable'
            WHEN refresh_token_enc IS NOT NULL THEN 'refreshable'
            ELSE 'unauthorized' END AS credential
FROM clientes
