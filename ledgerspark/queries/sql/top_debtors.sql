SELECT empresa_id,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY saldo_vencido DESC, pessoa_nome NULLS LAST))::INTEGER AS row_no,
       pessoa_nome, qtd_parcelas, saldo_vencido, maior_atraso,
       saldo_vencido::DOUBLE / (sum(saldo_vencido) OVER (PARTITION BY empresa_id))::DOUBLE
           AS participacao
FROM (
    SELECT empresa_id, pessoa_nome,
           count(*) AS qtd_parcelas,
           sum(saldo_aberto)::DECIMAL(28, 2) AS saldo_vencido,
           max(late) AS maior_atraso
    FROM aged_installments
    WHERE tipo = 'RECEBER' AND late > 0 AND is_open AND saldo_aberto > 0
    GROUP BY ALL
)
QUALIFY row_no <= 10
