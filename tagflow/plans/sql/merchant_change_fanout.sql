WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN NOT is_delete AND liberado_operacao = 1 THEN cod_grupo_ec END AS new_group
    FROM merchant_log
    WHERE id IS NOT NULL
),
steps AS (
    SELECT *, lag(new_group) OVER (PARTITION BY id ORDER BY log_offset) AS old_group FROM records
),
changes AS (
    SELECT * FROM steps WHERE old_group IS DISTINCT FROM new_group
),
events AS (
    SELECT log_offset, 'leave' AS op, id, sent_at, old_group AS cod_grupo_ec FROM changes
    UNION ALL
    SELECT log_offset, 'join', id, sent_at, new_group FROM changes
),
tag_states AS (
    SELECT *, coalesce(min(sent_at) OVER newer, TIMESTAMPTZ 'infinity') AS replaced_at
    FROM (SELECT DISTINCT * FROM tag_log WHERE id IS NOT NULL)
    WINDOW newer AS (
        PARTITION BY id ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT e.log_offset, e.op, e.id, e.sent_at, e.cod_grupo_ec, count(t.id) AS n_tags
FROM events e
LEFT JOIN tag_states t
    ON t.cod_grupo_ec = e.cod_grupo_ec AND NOT t.is_delete
    AND t.sent_at <= e.sent_at AND e.sent_at < t.replaced_at
WHERE e.cod_grupo_ec IS NOT NULL
GROUP BY ALL
