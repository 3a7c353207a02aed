WITH records AS (
    SELECT 'merchant' AS kind, log_offset, sent_at FROM merchant_log
    UNION
    SELECT 'tag', log_offset, sent_at FROM tag_log
),
clocked AS (
    SELECT *, max(sent_at) OVER (PARTITION BY kind ORDER BY log_offset) AS clock FROM records
)
SELECT kind, wait_s, count(*) FILTER (sent_at + to_seconds(wait_s) < clock) AS n_lost,
       count(*) AS n_records
FROM (SELECT *, unnest([0, 60, 3600, 86400, 604800]) AS wait_s FROM clocked)
GROUP BY kind, wait_s
