SELECT id, nome, cnpj, email_contato, ativo, sync_ativo, sync_frequencia_min,
       refresh_token_enc IS NOT NULL AS tem_refresh_token,
       ultimo_sync_em,
       row_number() OVER (ORDER BY nome, id) AS row_no
FROM clientes
