SELECT empresa_id,
       date_trunc('month', data_vencimento)::DATE AS mes,
       count(*) AS qtd_parcelas,
       sum(valor_previsto)::DECIMAL(28, 2) AS valor_devido,
       coalesce(sum(saldo_aberto) FILTER (status <> 'PAGA'), 0)::DECIMAL(28, 2) AS valor_vencido,
       valor_vencido::DOUBLE / nullif(valor_devido, 0)::DOUBLE AS inadimplencia
FROM aged_installments
WHERE tipo = 'RECEBER' AND late > 0 AND valor_previsto IS NOT NULL AND status <> 'CANCELADA'
GROUP BY empresa_id, mes
