SELECT endpoint,
       to_timestamp(floor(epoch(iniciado_em) / 3600) * 3600) AS hour_start,
       count(*) AS runs,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'running') AS unfinished,
       errors / runs AS error_rate,
       coalesce(sum(registros) FILTER (status = 'success'), 0)::BIGINT AS registros,
       max(epoch_us(finalizado_em) - epoch_us(iniciado_em)) AS slowest_micros
FROM sync_control
GROUP BY endpoint, hour_start
