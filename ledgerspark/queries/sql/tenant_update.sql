WITH allowed AS (
    SELECT DISTINCT *
    FROM tenant_requests r
    WHERE acao = 'update' AND nome IS NOT NULL AND coalesce(sync_frequencia_min, 60) >= 5
      AND empresa_id IN (SELECT id FROM clientes)
      AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cnpj = r.cnpj AND c.id <> r.empresa_id)
),
granted AS (
    SELECT *
    FROM allowed
    QUALIFY cnpj IS NULL
         OR empresa_id = first_value(empresa_id)
                             OVER (PARTITION BY cnpj ORDER BY requested_at, request_id)
),
edits AS (
    SELECT empresa_id AS id, nome, cnpj, email_contato,
           coalesce(sync_ativo, true) AS sync_ativo,
           coalesce(sync_frequencia_min, 60) AS sync_frequencia_min,
           TIMESTAMPTZ '2024-03-31 12:00:00+00' AS atualizado_em,
           count(*) OVER (PARTITION BY empresa_id) AS accepted
    FROM granted
    QUALIFY row_number() OVER (PARTITION BY empresa_id
                               ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM edits
UNION ALL
SELECT id, nome, cnpj, email_contato, sync_ativo, sync_frequencia_min, atualizado_em, 0
FROM clientes
WHERE id NOT IN (SELECT id FROM edits)
