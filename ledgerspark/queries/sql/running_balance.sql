SELECT *,
       (sum(entrada_realizada - saida_realizada)
            OVER (PARTITION BY empresa_id ORDER BY data NULLS LAST))::DECIMAL(28, 2)
           AS saldo_acumulado
FROM flow_series
