SELECT id, empresa_id, endpoint, iniciado_em, finalizado_em, status, registros,
       mensagem_erro AS erro,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY iniciado_em DESC, id DESC))::INTEGER AS row_no
FROM sync_control
QUALIFY row_no <= 20
