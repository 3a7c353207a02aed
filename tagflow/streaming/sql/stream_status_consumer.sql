SELECT * EXCLUDE (log_offset, sent_at), log_offset, sent_at
FROM status_log
QUALIFY row_number() OVER (PARTITION BY id, cod_ec ORDER BY log_offset DESC) = 1
