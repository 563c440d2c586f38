SELECT empresa_id, endpoint, id_externo, field_name,
       'malformed' AS reason,
       doc ->> ('$.' || field_name) AS raw_value
FROM (
    SELECT *,
           unnest(CASE WHEN endpoint = 'categorias' THEN ['considera_custo_dre']
                       WHEN endpoint = 'centros_custo' THEN ['ativo']
                       WHEN endpoint = 'contas_financeiras' THEN ['ativo', 'saldo_inicial']
                       WHEN endpoint = 'vendas' THEN ['numero', 'data', 'total']
                       WHEN endpoint IN ('contas_pagar', 'contas_receber')
                           THEN ['total', 'pago', 'data_vencimento', 'data_alteracao'] END)
               AS field_name
    FROM staged_records
)
WHERE CASE WHEN field_name IN ('considera_custo_dre', 'ativo') THEN f[field_name].bad_flag
           WHEN field_name IN ('saldo_inicial', 'total', 'pago') THEN f[field_name].bad_amount
           WHEN field_name = 'numero' THEN f[field_name].bad_whole
           WHEN field_name IN ('data', 'data_vencimento') THEN f[field_name].bad_day
           ELSE f[field_name].bad_day AND f['pago'].unrounded > 0
                AND f['pago'].unrounded >= f['total'].unrounded END
UNION ALL
SELECT empresa_id, unnest(['contas_pagar', 'contas_receber']), id_externo, 'id_externo',
       'both_sides', id_externo
FROM ids_on_both_sides
