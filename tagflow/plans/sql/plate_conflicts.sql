WITH tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
plated AS (
    SELECT *, CASE WHEN regexp_full_match(translate(placa, ' -', ''),
                                          '[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}')
                   THEN upper(translate(placa, ' -', '')) END AS plate
    FROM tags
)
SELECT plate, count(*) AS n_tags, count(DISTINCT cod_grupo_ec) AS n_groups,
       list(id ORDER BY id) AS tag_ids
FROM plated
WHERE ativo AND plate IS NOT NULL
GROUP BY plate
HAVING count(*) > 1
