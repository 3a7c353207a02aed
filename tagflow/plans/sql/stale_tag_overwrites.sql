WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(data_alteracao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(data_alteracao, '%Y-%m-%d %H:%M:%S') END AS changed_at
    FROM tag_log
),
tags AS (
    SELECT * FROM timed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
newest AS (
    SELECT * FROM timed
    WHERE NOT is_delete AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, log_offset DESC) = 1
)
SELECT id, c.log_offset AS current_offset, n.log_offset AS newest_offset,
       date_diff('second', c.changed_at, n.changed_at) AS seconds_behind,
       (c.ativo, c.bloqueio_saldo, c.cod_grupo_ec)
           IS DISTINCT FROM (n.ativo, n.bloqueio_saldo, n.cod_grupo_ec) AS status_differs
FROM tags c JOIN newest n USING (id)
WHERE c.changed_at < n.changed_at
