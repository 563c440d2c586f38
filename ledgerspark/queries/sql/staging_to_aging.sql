SELECT empresa_id,
       CASE WHEN late <= 0 THEN 'A vencer' WHEN late <= 30 THEN '01-30 dias'
            WHEN late <= 60 THEN '31-60 dias' WHEN late <= 90 THEN '61-90 dias'
            WHEN late > 90 THEN '90+ dias' END AS faixa,
       count(*) AS qtd_parcelas,
       sum(f['total'].amount::DECIMAL(28, 2) - coalesce(f['pago'].amount, 0))::DECIMAL(28, 2)
           AS saldo_aberto
FROM (SELECT *, DATE '2024-03-31' - f['data_vencimento'].day AS late FROM staged_records)
WHERE endpoint = 'contas_receber'
  AND coalesce(doc ->> '$.status_traduzido', doc ->> '$.status') NOT IN ('PAGA', 'CANCELADA')
  AND NOT (f['total'].bad_amount OR f['pago'].bad_amount OR f['data_vencimento'].bad_day)
GROUP BY ALL
