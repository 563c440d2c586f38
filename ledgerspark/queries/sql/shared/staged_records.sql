-- Each staged record with its document and, in f, every top-level member under all typed readings.
-- DuckDB would read decimal numbers as doubles, so they are quoted first, without trailing zeros.
-- Those with an exponent are quoted behind a mark, and read as decimals later.
WITH marked AS (
    SELECT empresa_id, endpoint, id_externo,
           replace(replace(replace(
               regexp_replace(payload, '("(?:[^"\\]|\\.)*")|(-?[\d.]+[eE][-+]?\d+)',
                              '\1' || chr(1) || '\2' || chr(2), 'g'),
               chr(1) || chr(2), ''), chr(1), '"exponent:'), chr(2), '"') AS payload
    FROM raw_eventos
),
documents AS (
    SELECT empresa_id, endpoint, id_externo,
           try_cast(replace(replace(
               regexp_replace(payload, '("(?:[^"\\]|\\.)*")|(-?\d+\.\d*[1-9])0*|(-?\d+)\.0+',
                              '\1' || chr(1) || '\2\3' || chr(1), 'g'),
               chr(1) || chr(1), ''), chr(1), '"') AS JSON) AS doc
    FROM marked
),
texts AS (
    SELECT *, nullif(trim(doc ->> ('$.' || member), ' '), '') AS spelled,
           if(spelled LIKE 'exponent:%', try_cast(spelled[10:] AS DECIMAL(38, 20))::VARCHAR, spelled)
               AS word
    FROM (SELECT *,
                 unnest(['considera_custo_dre', 'ativo', 'numero', 'saldo_inicial', 'saldoInicial',
                         'total', 'pago', 'nao_pago', 'valor', 'valorPago', 'valorTotal',
                         'valorDesconto', 'data', 'data_vencimento', 'data_competencia',
                         'data_alteracao', 'dataVencimento', 'dataPagamento', 'dataVenda'])
                     AS member
          FROM documents)
),
readings AS (
    SELECT *,
           nullif(regexp_extract(word, '^[-+]?(\d+\.?\d*|\.\d+)$'), '') AS digits,
           try_cast(digits AS DECIMAL(18, 2)) AS amount,
           if(amount IS NULL, NULL, try_cast(digits AS DECIMAL(38, 20))) AS unrounded,
           try_cast(regexp_extract(word, '^[-+]?\d+$') AS INTEGER) AS whole,
           try_cast(regexp_extract(word, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS written_day,
           CASE WHEN lower(word) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(word) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS flag
    FROM texts
)
SELECT empresa_id, endpoint, id_externo,
       any_value(doc) AS doc,
       map_from_entries(list((member, {
           'amount': amount, 'unrounded': unrounded, 'whole': whole, 'day': written_day,
           'flag': flag,
           'bad_amount': word IS NOT NULL AND amount IS NULL,
           'bad_whole': word IS NOT NULL AND whole IS NULL,
           'bad_day': word IS NOT NULL AND written_day IS NULL,
           'bad_flag': word IS NOT NULL AND flag IS NULL
       }))) AS f
FROM readings
GROUP BY ALL
