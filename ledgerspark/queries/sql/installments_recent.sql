SELECT empresa_id, parcela_id, tipo, pessoa_nome, data_vencimento, data_pagamento,
       coalesce(valor_previsto, 0) AS valor_previsto,
       coalesce(valor_pago, 0) AS valor_pago,
       coalesce(saldo_aberto, 0) AS saldo_aberto,
       status, situacao_calculada, dias_atraso, descricao,
       place AS row_no
FROM aged_installments
WHERE place <= 500
