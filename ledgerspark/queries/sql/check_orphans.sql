SELECT table_name, empresa_id, count(*) AS orphan_rows
FROM tenant_rows
WHERE empresa_id NOT IN (SELECT id FROM clientes)
GROUP BY ALL
