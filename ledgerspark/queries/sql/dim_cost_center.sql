WITH incoming AS (
    SELECT empresa_id,
           id_externo AS centro_id,
           doc ->> '$.nome' AS nome,
           coalesce(f['ativo'].flag, true) AS ativo
    FROM staged_records
    WHERE endpoint = 'centros_custo' AND NOT f['ativo'].bad_flag
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM dim_centro_custo ANTI JOIN incoming USING (empresa_id, centro_id)
