SELECT id,
       any_value(cod_ec ORDER BY log_offset DESC) AS cod_ec,
       any_value(tipo_ec ORDER BY log_offset DESC) AS tipo_ec,
       any_value(liberado_operacao ORDER BY log_offset DESC) AS liberado_operacao,
       any_value(cod_grupo_ec ORDER BY log_offset DESC) AS cod_grupo_ec
FROM merchant_log
WHERE id IS NOT NULL AND NOT is_delete
GROUP BY id
