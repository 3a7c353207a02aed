SELECT DISTINCT * EXCLUDE (is_delete)
FROM merchant_log
WHERE NOT is_delete AND liberado_operacao = 1
