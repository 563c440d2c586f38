SELECT empresa_id, data_base,
       CASE WHEN data_base - data_vencimento <= 30 THEN '01-30 dias'
            WHEN data_base - data_vencimento <= 60 THEN '31-60 dias'
            WHEN data_base - data_vencimento <= 90 THEN '61-90 dias'
            ELSE '90+ dias' END AS faixa,
       count(*) AS qtd_parcelas,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto
FROM (SELECT *, last_day(DATE '2023-04-01' + to_months(unnest(range(12))::INTEGER)) AS data_base
      FROM fato_parcela)
WHERE tipo = 'RECEBER' AND status <> 'CANCELADA' AND data_vencimento < data_base
  AND (data_pagamento IS NULL OR data_pagamento > data_base)
GROUP BY ALL
