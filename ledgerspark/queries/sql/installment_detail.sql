SELECT empresa_id, parcela_id, tipo, pessoa_nome, data_vencimento, data_pagamento, valor_previsto,
       valor_pago, saldo_aberto, status, situacao_calculada, dias_atraso, descricao
FROM aged_installments
