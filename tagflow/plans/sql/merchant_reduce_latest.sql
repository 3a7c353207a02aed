SELECT DISTINCT ON (id) id, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec, log_offset
FROM merchant_log
WHERE id IS NOT NULL AND NOT is_delete
ORDER BY id, log_offset DESC
