WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT cod_ec, id, tipo_ec, liberado_operacao, cod_grupo_ec, log_offset,
       count(*) OVER (PARTITION BY cod_ec) AS n_merchants
FROM merchants
WHERE cod_ec IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY cod_ec)
