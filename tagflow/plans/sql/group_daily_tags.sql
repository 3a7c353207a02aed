WITH states AS (
    SELECT *, coalesce(min(sent_at) OVER newer, TIMESTAMPTZ 'infinity') AS replaced_at
    FROM (SELECT DISTINCT * FROM tag_log WHERE id IS NOT NULL)
    WINDOW newer AS (
        PARTITION BY id ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
),
days AS (
    SELECT d::DATE AS snapshot_day, (d + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS day_end
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
)
SELECT snapshot_day, cod_grupo_ec, count(*) AS n_tags, count(*) FILTER (ativo) AS n_active,
       count(*) FILTER (bloqueio_saldo) AS n_blocked
FROM days JOIN states ON sent_at < day_end AND day_end <= replaced_at
WHERE NOT is_delete AND cod_grupo_ec IS NOT NULL
GROUP BY snapshot_day, cod_grupo_ec
