SELECT empresa_id, row_no,
       strftime(i.mes, '%Y-%m-%d') AS mes_iso,
       coalesce(string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month(i.mes)]
                    || '. de ' || year(i.mes), '—') AS mes,
       coalesce(nullif(tipo_categoria, ''), '—') AS tipo_categoria,
       coalesce(nullif(categoria, ''), '(sem categoria)') AS categoria,
       amounts[1] AS valor_previsto,
       amounts[2] AS valor_realizado,
       replace(format('{:,}', qtd_lancamentos), ',', '.') AS qtd_lancamentos
FROM (
    SELECT *,
           [if(x < 0, '-', '') || 'R$' || chr(160)
                || replace(format('{:,}', trunc(abs(x))::HUGEINT), ',', '.')
                || ',' || right(x::VARCHAR, 2)
            FOR x IN [valor_previsto, valor_realizado]] AS amounts
    FROM monthly_income
) i
