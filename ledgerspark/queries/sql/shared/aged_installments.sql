SELECT *,
       (valor_previsto::DECIMAL(19, 2) - coalesce(valor_pago, 0))::DECIMAL(19, 2) AS saldo_aberto,
       status NOT IN ('PAGA', 'CANCELADA') AS is_open,
       (DATE '2024-03-31' - data_vencimento)::INTEGER AS late,
       CASE WHEN late <= 0 THEN 1 WHEN late <= 30 THEN 2 WHEN late <= 60 THEN 3
            WHEN late <= 90 THEN 4 WHEN late > 90 THEN 5 END AS bucket,
       CASE WHEN data_pagamento IS NOT NULL THEN 'LIQUIDADO' WHEN late > 0 THEN 'VENCIDO'
            WHEN late <= 0 THEN 'A_VENCER' ELSE 'ABERTO' END AS situacao_calculada,
       if(situacao_calculada = 'VENCIDO', late, 0) AS dias_atraso,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY data_vencimento DESC NULLS LAST, parcela_id))::INTEGER AS place
FROM fato_parcela
