WITH marked AS (
    SELECT c.*, up.categoria_id IS NULL AS is_top
    FROM dim_categoria c
    LEFT JOIN dim_categoria up
           ON up.empresa_id = c.empresa_id AND up.categoria_id = c.categoria_pai_id
)
SELECT a.empresa_id, a.categoria_id,
       CASE WHEN bool_or(m.categoria_pai_id IS NULL) THEN 'rooted'
            WHEN bool_or(is_top) THEN 'dangling'
            ELSE 'cycle' END AS chain,
       max(ancestor) FILTER (is_top) AS root_id,
       max(nome) FILTER (is_top) AS root_nome,
       if(bool_or(is_top), count(*) - 1, NULL)::INTEGER AS depth
FROM category_ancestors a
JOIN marked m ON m.empresa_id = a.empresa_id AND m.categoria_id = a.ancestor
GROUP BY ALL
