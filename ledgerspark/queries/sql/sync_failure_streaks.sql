-- Counting successes backwards gives each series of errors the number of the success that ends it.
SELECT first(id ORDER BY iniciado_em, id) AS first_id,
       empresa_id, endpoint,
       count(*) FILTER (status = 'error') AS failures,
       min(iniciado_em) AS first_at,
       max(iniciado_em) FILTER (status = 'error') AS last_at,
       last(mensagem_erro ORDER BY iniciado_em, id) FILTER (status = 'error') AS last_error,
       max(iniciado_em) FILTER (status = 'success') AS recovered_at
FROM (
    SELECT *,
           count(*) FILTER (status = 'success')
               OVER (PARTITION BY empresa_id, endpoint ORDER BY iniciado_em DESC, id DESC) AS series
    FROM sync_control
    WHERE status IN ('success', 'error')
)
GROUP BY empresa_id, endpoint, series
HAVING failures >= 2
