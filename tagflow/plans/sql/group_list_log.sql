WITH records AS (
    SELECT DISTINCT * FROM merchant_log WHERE NOT is_delete AND cod_grupo_ec IS NOT NULL
)
SELECT cod_grupo_ec, count(*) AS n_ecs,
       list(struct_pack(id, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec) ORDER BY log_offset)
           AS ecs
FROM records
GROUP BY cod_grupo_ec
