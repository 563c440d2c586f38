WITH purged AS (
    SELECT id AS empresa_id, true AS gone
    FROM clientes
    WHERE id IN (SELECT empresa_id FROM tenant_requests WHERE acao = 'purge')
)
SELECT table_name,
       count(empresa_id) AS rows_before,
       count(gone) AS rows_removed,
       count(empresa_id) FILTER (gone IS NULL) AS rows_after,
       count(DISTINCT empresa_id) FILTER (gone IS NULL) AS tenants_after
FROM unnest(['clientes', 'sync_control', 'raw_eventos', 'dim_categoria', 'dim_centro_custo',
             'dim_conta_financeira', 'fato_parcela', 'fato_venda']) AS names(table_name)
LEFT JOIN tenant_rows USING (table_name)
LEFT JOIN purged USING (empresa_id)
GROUP BY ALL
