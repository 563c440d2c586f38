SELECT empresa_id,
       if(endpoint = 'contas_pagar', 'PAGAR', 'RECEBER') AS tipo,
       count(*) AS qtd_parcelas,
       sum(paid)::DECIMAL(28, 2) AS valor_pago,
       avg(days) AS prazo_medio,
       sum(days::INTEGER * paid)::DOUBLE / nullif(sum(paid), 0)::DOUBLE AS prazo_ponderado
FROM (SELECT *,
             f['pago'].amount::DECIMAL(28, 2) AS paid,
             f['data_alteracao'].day - f['data_competencia'].day AS days
      FROM staged_records)
WHERE endpoint IN ('contas_pagar', 'contas_receber') AND days IS NOT NULL
  AND f['pago'].unrounded > 0 AND f['pago'].unrounded >= f['total'].unrounded
GROUP BY ALL
