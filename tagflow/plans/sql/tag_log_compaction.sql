SELECT *
FROM tag_log
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1
    AND NOT (is_delete AND sent_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')
