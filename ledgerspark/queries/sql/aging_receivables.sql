SELECT empresa_id,
       ['A vencer', '01-30 dias', '31-60 dias', '61-90 dias', '90+ dias'][bucket] AS faixa,
       count(*) AS qtd_parcelas,
       sum(saldo_aberto)::DECIMAL(28, 2) AS saldo_aberto
FROM aged_installments
WHERE tipo = 'RECEBER' AND is_open
GROUP BY ALL
