WITH records AS (
    SELECT DISTINCT * FROM tag_log WHERE id IS NOT NULL
),
steps AS (
    SELECT *, lead(records) OVER by_id AS next_record,
           (is_delete, bloqueio_saldo) IS DISTINCT FROM
               lag((is_delete, bloqueio_saldo)) OVER by_id AS opens
    FROM records
    WINDOW by_id AS (PARTITION BY id ORDER BY log_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY log_offset) AS run FROM steps
),
spells AS (
    SELECT id, min(log_offset) AS from_offset, first(sent_at ORDER BY log_offset) AS blocked_at,
           last(next_record ORDER BY log_offset) AS closer, count(*) AS n_records
    FROM numbered
    WHERE NOT is_delete AND bloqueio_saldo
    GROUP BY id, run
)
SELECT id, from_offset, blocked_at, closer.sent_at AS ended_at,
       CASE WHEN closer.log_offset IS NULL THEN 'open'
            WHEN closer.is_delete THEN 'deleted'
            WHEN NOT closer.bloqueio_saldo THEN 'released'
            ELSE 'unknown' END AS ending,
       n_records
FROM spells
