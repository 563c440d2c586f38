SELECT a.empresa_id, a.conta_id, a.nome,
       coalesce(a.saldo_inicial, 0) AS saldo_inicial,
       coalesce(sum(valor_pago) FILTER (p.tipo = 'RECEBER'), 0)::DECIMAL(28, 2) AS entradas,
       coalesce(sum(valor_pago) FILTER (p.tipo = 'PAGAR'), 0)::DECIMAL(28, 2) AS saidas,
       (coalesce(a.saldo_inicial, 0) + entradas - saidas)::DECIMAL(28, 2) AS saldo_atual,
       max(data_pagamento) AS ultimo_movimento
FROM dim_conta_financeira a
LEFT JOIN fato_parcela p
       ON p.empresa_id = a.empresa_id AND p.conta_id = a.conta_id
      AND p.data_pagamento <= DATE '2024-03-31'
GROUP BY a.empresa_id, a.conta_id, a.nome, a.saldo_inicial
