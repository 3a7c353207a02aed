WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT cod_grupo_ec AS out_key, id, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec
FROM merchants
WHERE liberado_operacao = 1
