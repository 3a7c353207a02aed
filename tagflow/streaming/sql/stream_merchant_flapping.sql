WITH records AS (
    SELECT DISTINCT *, liberado_operacao IS NOT DISTINCT FROM 1 AS enabled
    FROM merchant_log
    WHERE id IS NOT NULL AND NOT is_delete
),
steps AS (
    SELECT *,
           sent_at > lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM records
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY sent_at) AS burst FROM steps
)
SELECT id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_records,
       count(*) FILTER (enabled) AS n_enabled, last(enabled ORDER BY log_offset) AS ends_enabled
FROM numbered
GROUP BY id, burst
HAVING count(*) >= 3 AND bool_or(enabled) AND NOT bool_and(enabled)
