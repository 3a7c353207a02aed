SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_records,
       count(*) FILTER (is_delete) AS n_deletes,
       count(*) FILTER (NOT is_delete AND NOT ativo) AS n_inactive,
       count(*) FILTER (NOT is_delete AND bloqueio_saldo) AS n_blocked
FROM (SELECT DISTINCT * FROM tag_log)
GROUP BY hour_start
