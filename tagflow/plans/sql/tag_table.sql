WITH tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(data_alteracao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(data_alteracao, '%Y-%m-%d %H:%M:%S') END AS changed_at
    FROM tags
)
SELECT id, tipo_ident, data_alteracao, placa, ativo, bloqueio_temp, bloqueio_saldo, cod_grupo_ec,
       log_offset, changed_at AT TIME ZONE 'UTC' AS changed_at
FROM timed
