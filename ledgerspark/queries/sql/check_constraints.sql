WITH requests AS (SELECT DISTINCT * FROM tenant_requests)
SELECT 'installment_key' AS rule_name, empresa_id, id_externo AS offender, 2::BIGINT AS row_count
FROM ids_on_both_sides
UNION ALL
SELECT 'event_required', empresa_id, id_externo, 1
FROM raw_eventos
WHERE endpoint = 'parcelas' AND (try_cast(payload AS JSON) ->> '$._evento_id') IS NULL
UNION ALL
SELECT 'tax_id_unique', NULL, cnpj, count(*)
FROM (SELECT cnpj FROM clientes UNION ALL SELECT cnpj FROM requests WHERE acao = 'create')
WHERE cnpj IS NOT NULL
GROUP BY cnpj
HAVING count(*) > 1
UNION ALL
SELECT 'name_required', empresa_id, request_id::VARCHAR, 1
FROM requests
WHERE acao IN ('create', 'update') AND nome IS NULL
