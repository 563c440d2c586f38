WITH latest AS (
    SELECT empresa_id, endpoint, status,
           CASE status WHEN 'success' THEN registros::VARCHAR WHEN 'error' THEN mensagem_erro END
               AS detail
    FROM sync_control
    QUALIFY row_number() OVER (PARTITION BY empresa_id, endpoint
                               ORDER BY iniciado_em DESC, id DESC) = 1
)
SELECT *,
       len([s FOR s IN [categorias_status, centros_custo_status, contas_financeiras_status,
                        contas_pagar_status, contas_receber_status, vendas_status]
            IF s = 'error'])::INTEGER AS feeds_failed
FROM latest
PIVOT (max(status) AS status, max(detail) AS detail
       FOR endpoint IN ('categorias', 'centros_custo', 'contas_financeiras', 'contas_pagar',
                        'contas_receber', 'vendas'))
