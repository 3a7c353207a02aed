WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
rosters AS (
    SELECT * FROM group_log
    QUALIFY row_number() OVER (PARTITION BY cod_grupo_ec ORDER BY log_offset DESC) = 1
),
listed AS (
    SELECT cod_grupo_ec, unnest(ecs).id AS id FROM rosters
),
members AS (
    SELECT cod_grupo_ec, id FROM merchants WHERE liberado_operacao = 1 AND cod_grupo_ec IS NOT NULL
)
SELECT cod_grupo_ec, id, 'not_listed' AS finding FROM (FROM members EXCEPT FROM listed)
UNION ALL
SELECT extra.cod_grupo_ec, extra.id,
       CASE WHEN m.id IS NULL THEN 'gone'
            WHEN m.liberado_operacao IS DISTINCT FROM 1 THEN 'disabled'
            ELSE 'moved' END
FROM (FROM listed EXCEPT FROM members) extra LEFT JOIN merchants m ON m.id = extra.id
WHERE extra.id IS NOT NULL
