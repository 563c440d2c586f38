SELECT *,
       (entrada_realizada + entrada_prevista - saida_realizada - saida_prevista)::DECIMAL(28, 2)
           AS saldo
FROM daily_flows
WHERE data_ref BETWEEN DATE '2024-03-31' AND DATE '2024-04-30'
