SELECT id, nome, ultimo_sync_em,
       row_number() OVER (ORDER BY coalesce(epoch_us(ultimo_sync_em), 0), id) AS row_no
FROM clientes
WHERE ativo AND sync_ativo AND refresh_token_enc IS NOT NULL
  AND (ultimo_sync_em IS NULL
       OR ultimo_sync_em + to_minutes(sync_frequencia_min) < TIMESTAMPTZ '2024-03-31 12:00:00+00')
