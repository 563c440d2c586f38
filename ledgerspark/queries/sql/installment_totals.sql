SELECT empresa_id, tipo,
       count(*) AS qtd_parcelas,
       coalesce(sum(valor_previsto), 0)::DECIMAL(28, 2) AS total_previsto,
       coalesce(sum(saldo_aberto), 0)::DECIMAL(28, 2) AS total_aberto,
       count(*) FILTER (place <= 500) AS listed_parcelas,
       coalesce(sum(valor_previsto) FILTER (place <= 500), 0)::DECIMAL(28, 2) AS listed_previsto,
       coalesce(sum(saldo_aberto) FILTER (place <= 500), 0)::DECIMAL(28, 2) AS listed_aberto
FROM aged_installments
GROUP BY ALL
