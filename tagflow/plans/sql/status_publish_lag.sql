WITH lags AS (
    SELECT (t.sent_at AT TIME ZONE 'UTC')::DATE AS sent_day,
           (epoch_us(min(s.sent_at)) - epoch_us(t.sent_at)) // 1000 AS lag_ms
    FROM tag_log t
    LEFT JOIN status_log s
        ON s.id = t.id AND s.data_alteracao = t.data_alteracao AND s.sent_at >= t.sent_at
    WHERE NOT t.is_delete AND t.id IS NOT NULL AND t.data_alteracao IS NOT NULL
    GROUP BY t.log_offset, t.sent_at
),
days AS (
    SELECT sent_day, count(*) AS n_records, count(lag_ms) AS n,
           list(lag_ms ORDER BY lag_ms) FILTER (lag_ms IS NOT NULL) AS sorted
    FROM lags
    GROUP BY sent_day
)
SELECT sent_day, n_records, n AS n_published, sorted[(n + 1) // 2] AS p50_ms,
       sorted[(99 * n + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM days
