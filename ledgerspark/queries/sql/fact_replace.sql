WITH refreshed AS (
    SELECT empresa_id FROM raw_eventos
    EXCEPT
    SELECT empresa_id FROM ids_on_both_sides
    EXCEPT
    SELECT r.empresa_id
    FROM raw_eventos r
    ANTI JOIN staged_installments i ON i.empresa_id = r.empresa_id AND i.parcela_id = r.id_externo
    WHERE endpoint IN ('contas_pagar', 'contas_receber')
)
SELECT * FROM staged_installments SEMI JOIN refreshed USING (empresa_id)
UNION ALL
SELECT * FROM fato_parcela ANTI JOIN refreshed USING (empresa_id)
