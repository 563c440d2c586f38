SELECT *,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY tipo NULLS LAST, realizado DESC NULLS FIRST,
                                    categoria NULLS LAST))::INTEGER AS row_no
FROM (
    SELECT empresa_id, categoria,
           tipo_categoria AS tipo,
           sum(valor_pago)::DECIMAL(28, 2) AS realizado
    FROM categorized_installments
    WHERE matched AND data_pagamento >= DATE '2024-03-01'
    GROUP BY ALL
)
