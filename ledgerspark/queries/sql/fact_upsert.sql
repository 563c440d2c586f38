WITH incoming AS (
    SELECT i.* REPLACE (p.numero AS numero, p.conta_id AS conta_id)
    FROM staged_installments i
    ANTI JOIN ids_on_both_sides b ON b.empresa_id = i.empresa_id AND b.id_externo = i.parcela_id
    LEFT JOIN fato_parcela p ON p.empresa_id = i.empresa_id AND p.parcela_id = i.parcela_id
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM fato_parcela ANTI JOIN incoming USING (empresa_id, parcela_id)
