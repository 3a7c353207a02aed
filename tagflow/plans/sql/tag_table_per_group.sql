SELECT DISTINCT ON (cod_grupo_ec) * EXCLUDE (log_offset, sent_at, is_delete), log_offset
FROM tag_log
WHERE id IS NOT NULL AND cod_grupo_ec IS NOT NULL AND NOT is_delete
ORDER BY cod_grupo_ec, log_offset DESC
