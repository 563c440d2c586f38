SELECT *,
       (row_number() OVER (PARTITION BY empresa_id
                           ORDER BY data_venda DESC NULLS LAST, numero DESC NULLS FIRST,
                                    venda_id))::INTEGER AS row_no
FROM fato_venda
