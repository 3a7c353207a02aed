WITH records AS (
    SELECT DISTINCT * FROM merchant_log WHERE NOT is_delete AND cod_grupo_ec IS NOT NULL
),
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY cod_grupo_ec ORDER BY log_offset) - 1) // 10000 AS page
    FROM records
)
SELECT cod_grupo_ec, page,
       list(struct_pack(id, cod_ec, tipo_ec, liberado_operacao, cod_grupo_ec) ORDER BY log_offset)
           AS items,
       page = 0 AND count(*) < 10000 AS is_whole
FROM paged
GROUP BY cod_grupo_ec, page
