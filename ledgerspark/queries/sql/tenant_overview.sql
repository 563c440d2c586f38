SELECT id, nome, cnpj,
       refresh_token_enc IS NOT NULL AS tem_token,
       ultimo_sync_em,
       coalesce(installments, 0) AS qtd_parcelas,
       row_number() OVER (ORDER BY nome, id) AS row_no
FROM clientes
LEFT JOIN (SELECT empresa_id AS id, count(*) AS installments FROM fato_parcela GROUP BY ALL)
    USING (id)
WHERE ativo
