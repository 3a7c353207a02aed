WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT cod_grupo_ec, count(DISTINCT log_offset) AS n_records,
       (SELECT count(*) FROM merchants m
        WHERE m.cod_grupo_ec = r.cod_grupo_ec AND m.liberado_operacao = 1) AS n_enabled
FROM merchant_log r
WHERE id IS NOT NULL AND NOT is_delete AND cod_grupo_ec IS NOT NULL
GROUP BY cod_grupo_ec
