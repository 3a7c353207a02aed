WITH records AS (
    SELECT 'merchant' AS kind, id, log_offset, sent_at, cod_grupo_ec, is_delete FROM merchant_log
    UNION
    SELECT 'tag', id, log_offset, sent_at, cod_grupo_ec, is_delete FROM tag_log
),
steps AS (
    SELECT *, lag(cod_grupo_ec) OVER by_id AS from_group, lag(is_delete) OVER by_id AS was_delete
    FROM records
    WINDOW by_id AS (PARTITION BY kind, id ORDER BY log_offset)
)
SELECT kind, from_group, cod_grupo_ec AS to_group, count(*) AS n_moves, count(DISTINCT id) AS n_ids,
       max(sent_at) AS last_moved_at
FROM steps
WHERE id IS NOT NULL AND NOT is_delete AND NOT was_delete AND from_group <> cod_grupo_ec
GROUP BY kind, from_group, cod_grupo_ec
