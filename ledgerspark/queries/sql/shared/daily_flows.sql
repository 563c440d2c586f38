SELECT empresa_id,
       coalesce(data_pagamento, data_vencimento) AS data_ref,
       sum(if(paid AND tipo = 'RECEBER', valor_pago, 0))::DECIMAL(28, 2) AS entrada_realizada,
       sum(if(paid AND tipo = 'PAGAR', valor_pago, 0))::DECIMAL(28, 2) AS saida_realizada,
       sum(if(NOT paid AND tipo = 'RECEBER', valor_previsto, 0))::DECIMAL(28, 2)
           AS entrada_prevista,
       sum(if(NOT paid AND tipo = 'PAGAR', valor_previsto, 0))::DECIMAL(28, 2) AS saida_prevista
FROM (SELECT *, data_pagamento IS NOT NULL AS paid FROM fato_parcela)
GROUP BY ALL
