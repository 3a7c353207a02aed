WITH records AS (
    SELECT DISTINCT * FROM merchant_log WHERE id IS NOT NULL
),
steps AS (
    SELECT *, lead(records) OVER by_id AS next_record,
           (is_delete, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec) IS DISTINCT FROM
               lag((is_delete, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec)) OVER by_id AS opens
    FROM records
    WINDOW by_id AS (PARTITION BY id ORDER BY log_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY log_offset) AS run FROM steps
)
SELECT id, min(log_offset) AS from_offset,
       last(next_record.log_offset ORDER BY log_offset) AS to_offset,
       first(sent_at ORDER BY log_offset) AS valid_from,
       last(next_record.sent_at ORDER BY log_offset) AS valid_to,
       cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec, count(*) AS n_records
FROM numbered
WHERE NOT is_delete
GROUP BY id, run, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec
