SELECT empresa_id, tipo,
       ['A_Vencer', '01-30d', '31-60d', '61-90d', '90d+'][bucket] AS faixa,
       count(*) AS qtd_parcelas,
       coalesce(sum(saldo_aberto), 0)::DECIMAL(28, 2) AS saldo_aberto,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS valor_previsto,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_pago,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY tipo, bucket NULLS LAST))::INTEGER AS row_no
FROM aged_installments
WHERE is_open
GROUP BY empresa_id, tipo, bucket
