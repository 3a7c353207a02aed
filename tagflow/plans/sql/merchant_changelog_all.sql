WITH records AS (
    SELECT DISTINCT *, NOT is_delete AND liberado_operacao IS NOT DISTINCT FROM 1 AS passes
    FROM merchant_log
    WHERE id IS NOT NULL
)
SELECT log_offset, id, CASE WHEN passes THEN 'U' ELSE 'D' END AS op,
       CASE WHEN passes THEN cod_ec END AS cod_ec,
       CASE WHEN passes THEN tipo_ec END AS tipo_ec,
       CASE WHEN passes THEN liberado_operacao END AS liberado_operacao,
       CASE WHEN passes THEN cod_grupo_ec END AS cod_grupo_ec
FROM records
