WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT cod_ec, count(DISTINCT m.id) AS n_merchants, count(DISTINCT m.cod_grupo_ec) AS n_groups,
       count(DISTINCT t.id) AS n_tags
FROM merchants m LEFT JOIN tags t USING (cod_grupo_ec)
WHERE liberado_operacao = 1 AND cod_ec IS NOT NULL
GROUP BY cod_ec
HAVING n_merchants > 1
