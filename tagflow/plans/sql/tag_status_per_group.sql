WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
tags AS (
    SELECT DISTINCT ON (cod_grupo_ec) * EXCLUDE (log_offset, sent_at, is_delete), log_offset
    FROM tag_log
    WHERE id IS NOT NULL AND cod_grupo_ec IS NOT NULL AND NOT is_delete
    ORDER BY cod_grupo_ec, log_offset DESC
)
SELECT DISTINCT cod_grupo_ec, t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident, t.data_alteracao,
       t.placa, t.ativo, t.bloqueio_saldo AS bloqueado
FROM tags t JOIN merchants m USING (cod_grupo_ec)
WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
