SELECT *,
       (entrada_realizada - saida_realizada)::DECIMAL(28, 2) AS saldo_realizado,
       (entrada_prevista - saida_prevista)::DECIMAL(28, 2) AS saldo_previsto
FROM (
    SELECT empresa_id,
           coalesce(sum(entrada_realizada), 0)::DECIMAL(28, 2) AS entrada_realizada,
           coalesce(sum(saida_realizada), 0)::DECIMAL(28, 2) AS saida_realizada,
           coalesce(sum(entrada_prevista), 0)::DECIMAL(28, 2) AS entrada_prevista,
           coalesce(sum(saida_prevista), 0)::DECIMAL(28, 2) AS saida_prevista
    FROM daily_flows
    GROUP BY ALL
)
