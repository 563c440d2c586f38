SELECT empresa_id, id_externo FROM raw_eventos WHERE endpoint = 'contas_pagar'
INTERSECT
SELECT empresa_id, id_externo FROM raw_eventos WHERE endpoint = 'contas_receber'
