SELECT empresa_id, endpoint, sync_frequencia_min,
       max(iniciado_em) AS last_try_at,
       max(iniciado_em) FILTER (status = 'success') AS last_success_at,
       coalesce(last_success_at + to_minutes(3 * sync_frequencia_min)
                    < TIMESTAMPTZ '2024-03-31 12:00:00+00', true) AS stale
FROM (
    SELECT id AS empresa_id, sync_frequencia_min,
           unnest(['categorias', 'centros_custo', 'contas_financeiras', 'contas_pagar',
                   'contas_receber', 'vendas']) AS endpoint
    FROM clientes
    WHERE ativo AND sync_ativo AND refresh_token_enc IS NOT NULL
)
LEFT JOIN sync_control USING (empresa_id, endpoint)
GROUP BY empresa_id, endpoint, sync_frequencia_min
