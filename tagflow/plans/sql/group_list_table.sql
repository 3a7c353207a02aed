WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT cod_grupo_ec, count(*) AS n_ecs,
       list(struct_pack(id, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec) ORDER BY id) AS ecs
FROM merchants
WHERE liberado_operacao = 1 AND cod_grupo_ec IS NOT NULL
GROUP BY cod_grupo_ec
