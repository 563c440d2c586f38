SELECT empresa_id,
       data_ref AS data,
       coalesce(entrada_realizada, 0) AS entrada_realizada,
       coalesce(saida_realizada, 0) AS saida_realizada,
       coalesce(entrada_prevista, 0) AS entrada_prevista,
       coalesce(saida_prevista, 0) AS saida_prevista
FROM daily_flows
