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
status AS (
    SELECT DISTINCT t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident, t.data_alteracao, t.placa,
           t.ativo, t.bloqueio_saldo AS bloqueado
    FROM tags t JOIN merchants m USING (cod_grupo_ec)
    WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
),
plated AS (
    SELECT *, CASE WHEN regexp_full_match(translate(placa, ' -', ''),
                                          '[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}')
                   THEN upper(translate(placa, ' -', '')) END AS plate
    FROM tags
)
SELECT plate, cod_ec, bool_or(passes) AS allowed,
       first(id ORDER BY passes DESC, log_offset DESC) AS tag_id, count(*) AS n_tags
FROM (SELECT id, cod_ec, coalesce(ativo AND NOT bloqueado, false) AS passes FROM status)
JOIN plated USING (id)
WHERE plate IS NOT NULL
GROUP BY plate, cod_ec
