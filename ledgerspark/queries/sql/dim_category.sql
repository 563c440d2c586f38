WITH incoming AS (
    SELECT s.empresa_id,
           id_externo AS categoria_id,
           doc ->> '$.nome' AS nome,
           coalesce(upper(doc ->> '$.tipo'), '') AS tipo,
           if(d.categoria_id IS NULL, true, d.ativo) AS ativo,
           doc ->> '$.categoria_pai' AS categoria_pai_id,
           coalesce(f['considera_custo_dre'].flag, false) AS considera_custo_dre
    FROM staged_records s
    LEFT JOIN dim_categoria d ON d.empresa_id = s.empresa_id AND d.categoria_id = s.id_externo
    WHERE endpoint = 'categorias' AND NOT f['considera_custo_dre'].bad_flag
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM dim_categoria ANTI JOIN incoming USING (empresa_id, categoria_id)
