WITH records AS (
    SELECT DISTINCT * FROM merchant_log WHERE id IS NOT NULL
)
SELECT id, count(*) AS n_records FROM records WHERE NOT is_delete GROUP BY id
