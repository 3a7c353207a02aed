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
published AS (
    SELECT * FROM status_log
    QUALIFY row_number() OVER (PARTITION BY id, cod_ec ORDER BY log_offset DESC) = 1
)
SELECT id, cod_ec, CASE WHEN o.id IS NULL THEN 'I' WHEN n.id IS NULL THEN 'D' ELSE 'U' END AS op,
       n.tipo_ident, n.data_alteracao, n.placa, n.ativo, n.bloqueado,
       o.log_offset AS published_offset
FROM published o FULL JOIN status n USING (id, cod_ec)
WHERE (o.id, o.tipo_ident, o.data_alteracao, o.placa, o.ativo, o.bloqueado)
    IS DISTINCT FROM (n.id, n.tipo_ident, n.data_alteracao, n.placa, n.ativo, n.bloqueado)
