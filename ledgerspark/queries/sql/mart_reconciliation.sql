SELECT empresa_id,
       count(*) FILTER (m.evento_id IS NULL) AS only_staging,
       count(*) FILTER (s.evento_id IS NULL) AS only_mart,
       count(*) FILTER (m.evento_id IS NOT NULL AND s.evento_id IS NOT NULL AND (
           s.data_vencimento IS DISTINCT FROM m.data_vencimento
           OR s.data_pagamento IS DISTINCT FROM m.data_pagamento
           OR s.valor_previsto IS DISTINCT FROM m.valor_previsto
           OR s.valor_pago IS DISTINCT FROM m.valor_pago
           OR s.status IS DISTINCT FROM m.status
           OR s.categoria_id IS DISTINCT FROM m.categoria_id)) AS differing,
       count(*) - only_staging - only_mart - differing AS agreeing,
       coalesce(sum(s.valor_previsto), 0)::DECIMAL(28, 2) AS previsto_staging,
       coalesce(sum(m.valor_previsto), 0)::DECIMAL(28, 2) AS previsto_mart
FROM staged_installments s
FULL JOIN fato_parcela m USING (empresa_id, tipo, parcela_id)
GROUP BY empresa_id
