-- Every category with itself and each existing category that its parent chain reaches.
WITH RECURSIVE reach(empresa_id, categoria_id, ancestor) AS (
    SELECT empresa_id, categoria_id, categoria_id FROM dim_categoria
    UNION
    SELECT r.empresa_id, r.categoria_id, up.categoria_id
    FROM reach r
    JOIN dim_categoria c ON c.empresa_id = r.empresa_id AND c.categoria_id = r.ancestor
    JOIN dim_categoria up ON up.empresa_id = c.empresa_id AND up.categoria_id = c.categoria_pai_id
)
SELECT * FROM reach
