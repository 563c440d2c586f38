SELECT 'clientes' AS table_name, id AS empresa_id FROM clientes
UNION ALL SELECT 'sync_control', empresa_id FROM sync_control
UNION ALL SELECT 'raw_eventos', empresa_id FROM raw_eventos
UNION ALL SELECT 'dim_categoria', empresa_id FROM dim_categoria
UNION ALL SELECT 'dim_centro_custo', empresa_id FROM dim_centro_custo
UNION ALL SELECT 'dim_conta_financeira', empresa_id FROM dim_conta_financeira
UNION ALL SELECT 'fato_parcela', empresa_id FROM fato_parcela
UNION ALL SELECT 'fato_venda', empresa_id FROM fato_venda
