WITH months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS step
    FROM (
        SELECT DISTINCT date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS month_start
        FROM (SELECT sent_at FROM merchant_log UNION ALL SELECT sent_at FROM tag_log)
    )
),
merchants AS (
    SELECT * FROM months
    JOIN merchant_log ON (sent_at AT TIME ZONE 'UTC') < month_start + INTERVAL 1 MONTH
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
tags AS (
    SELECT * FROM months
    JOIN tag_log ON (sent_at AT TIME ZONE 'UTC') < month_start + INTERVAL 1 MONTH
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
status AS (
    SELECT DISTINCT step, t.id, m.cod_ec, t.tipo_ident, t.data_alteracao, t.placa, t.ativo,
           t.bloqueio_saldo AS bloqueado
    FROM tags t JOIN merchants m USING (step, cod_grupo_ec)
    WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
),
last_changes AS (
    SELECT id, cod_ec, max(month_start) AS merged_month
    FROM (FROM status EXCEPT SELECT * REPLACE (step + 1 AS step) FROM status)
    JOIN months USING (step)
    GROUP BY id, cod_ec
)
SELECT id, cod_ec, id AS id_ident, tipo_ident, data_alteracao, placa, ativo, bloqueado, merged_month
FROM status JOIN last_changes USING (id, cod_ec)
WHERE step = (SELECT max(step) FROM months)
