WITH moves AS (
    SELECT empresa_id, data_pagamento,
           coalesce(data_pagamento, data_vencimento) AS moved_on,
           CASE tipo WHEN 'RECEBER' THEN 1 WHEN 'PAGAR' THEN -1 ELSE 0 END
               * coalesce(if(data_pagamento IS NULL, valor_previsto, valor_pago), 0)::DECIMAL(28, 2)
               AS amount
    FROM fato_parcela
),
openings AS (
    SELECT empresa_id, coalesce(sum(amount), 0) AS opening
    FROM (SELECT empresa_id, if(data_pagamento < DATE '2024-03-31', amount, 0) AS amount FROM moves
          UNION ALL
          SELECT empresa_id, saldo_inicial FROM dim_conta_financeira)
    GROUP BY ALL
),
balances AS (
    SELECT empresa_id, opening, moved_on,
           opening + sum(coalesce(amount, 0)) OVER (PARTITION BY empresa_id ORDER BY moved_on)
               AS balance
    FROM (SELECT *, DATE '2024-03-31' + unnest(range(91))::INTEGER AS moved_on FROM openings)
    LEFT JOIN (SELECT empresa_id, moved_on, sum(amount) AS amount FROM moves GROUP BY ALL)
        USING (empresa_id, moved_on)
)
SELECT empresa_id,
       opening::DECIMAL(28, 2) AS saldo_abertura,
       last(balance ORDER BY moved_on)::DECIMAL(28, 2) AS saldo_final,
       min(balance)::DECIMAL(28, 2) AS saldo_minimo,
       first(moved_on ORDER BY balance, moved_on) AS data_minimo,
       min(moved_on) FILTER (balance < 0) AS primeiro_negativo,
       (count(*) FILTER (balance < 0))::INTEGER AS dias_negativos
FROM balances
GROUP BY ALL
