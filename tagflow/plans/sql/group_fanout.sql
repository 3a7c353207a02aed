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
members AS (
    SELECT cod_grupo_ec, 'tag' AS kind FROM tags
    UNION ALL
    SELECT cod_grupo_ec, 'merchant' FROM merchants
    UNION ALL
    SELECT cod_grupo_ec, 'enabled' FROM merchants WHERE liberado_operacao = 1
    UNION ALL
    SELECT cod_grupo_ec, 'status' FROM status JOIN tags USING (id)
),
sizes AS (
    SELECT cod_grupo_ec,
           count(*) FILTER (kind = 'tag') AS n_tags,
           count(*) FILTER (kind = 'merchant') AS n_merchants,
           count(*) FILTER (kind = 'enabled') AS n_enabled,
           count(*) FILTER (kind = 'status') AS n_status
    FROM members
    WHERE cod_grupo_ec IS NOT NULL
    GROUP BY cod_grupo_ec
)
SELECT *, n_status / nullif(sum(n_status) OVER (), 0) AS status_share FROM sizes
