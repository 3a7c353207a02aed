WITH steps AS (
    SELECT *, lag(ecs) OVER (PARTITION BY cod_grupo_ec ORDER BY log_offset) AS earlier
    FROM (SELECT DISTINCT * FROM group_log)
),
members AS (
    SELECT log_offset, cod_grupo_ec, sent_at, unnest(ecs).id AS id FROM steps
),
former_members AS (
    SELECT log_offset, cod_grupo_ec, sent_at, unnest(earlier).id AS id FROM steps
)
SELECT log_offset, id, 'added' AS op, cod_grupo_ec, sent_at
FROM (FROM members EXCEPT FROM former_members)
WHERE id IS NOT NULL
UNION ALL
SELECT log_offset, id, 'removed', cod_grupo_ec, sent_at
FROM (FROM former_members EXCEPT FROM members)
WHERE id IS NOT NULL
