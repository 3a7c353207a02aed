WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN NOT is_delete AND liberado_operacao = 1 THEN cod_grupo_ec END AS new_group
    FROM merchant_log
    WHERE id IS NOT NULL
),
steps AS (
    SELECT *, lag(new_group) OVER (PARTITION BY id ORDER BY log_offset) AS old_group FROM records
)
SELECT log_offset, 'U' AS op, new_group AS cod_grupo_ec, id, cod_ec, tipo_ec
FROM steps
WHERE new_group IS NOT NULL
UNION ALL
SELECT log_offset, 'D', old_group, id, NULL, NULL
FROM steps
WHERE old_group IS NOT NULL AND old_group IS DISTINCT FROM new_group
