WITH records AS (
    SELECT 'merchant' AS kind, *, count(*) AS copies FROM merchant_wire GROUP BY ALL
    UNION ALL
    SELECT 'tag', *, count(*) FROM tag_wire GROUP BY ALL
),
steps AS (
    SELECT *, log_offset - lag(log_offset) OVER in_order - 1 AS skipped,
           sent_at < lag(sent_at) OVER in_order AS went_back
    FROM records
    WINDOW in_order AS (PARTITION BY kind, partition_no ORDER BY log_offset)
)
SELECT kind, partition_no, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS n_missing, count(*) FILTER (skipped > 0) AS n_gaps,
       count(*) FILTER (went_back) AS n_backward,
       count(*) FILTER (msg_value IS NULL) AS n_null_values
FROM steps
GROUP BY kind, partition_no
