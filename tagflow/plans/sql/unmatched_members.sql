WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
enabled AS (
    SELECT * FROM merchants WHERE liberado_operacao = 1
)
SELECT 'tag' AS kind, id, cod_grupo_ec,
       CASE WHEN cod_grupo_ec IS NULL THEN 'no_group'
            WHEN cod_grupo_ec IN (SELECT cod_grupo_ec FROM merchants) THEN 'none_enabled'
            ELSE 'no_merchant' END AS reason
FROM tags ANTI JOIN enabled USING (cod_grupo_ec)
UNION ALL
SELECT 'merchant', id, cod_grupo_ec, if(cod_grupo_ec IS NULL, 'no_group', 'no_tag')
FROM enabled ANTI JOIN tags USING (cod_grupo_ec)
