SELECT empresa_id,
       coalesce(sum(valor_previsto) FILTER (tipo = 'RECEBER'), 0)::DECIMAL(28, 2)
           AS total_a_receber,
       coalesce(sum(valor_pago) FILTER (tipo = 'RECEBER'), 0)::DECIMAL(28, 2) AS total_recebido,
       coalesce(sum(valor_previsto) FILTER (tipo = 'PAGAR'), 0)::DECIMAL(28, 2) AS total_a_pagar,
       coalesce(sum(valor_pago) FILTER (tipo = 'PAGAR'), 0)::DECIMAL(28, 2) AS total_pago,
       coalesce(sum(saldo_aberto) FILTER (tipo = 'RECEBER' AND is_open AND late > 0),
                0)::DECIMAL(28, 2) AS receber_vencido,
       coalesce(sum(saldo_aberto) FILTER (tipo = 'PAGAR' AND is_open AND late > 0),
                0)::DECIMAL(28, 2) AS pagar_vencido,
       count(*) FILTER (tipo = 'RECEBER') AS qtd_receber,
       count(*) FILTER (tipo = 'PAGAR') AS qtd_pagar,
       (total_a_receber - total_recebido - total_a_pagar + total_pago)::DECIMAL(28, 2)
           AS saldo_projetado
FROM (SELECT id AS empresa_id FROM clientes)
FULL JOIN aged_installments USING (empresa_id)
GROUP BY empresa_id
