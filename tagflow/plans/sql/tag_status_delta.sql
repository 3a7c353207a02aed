WITH earlier_merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
earlier_tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
earlier AS (
    SELECT DISTINCT t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident, t.data_alteracao, t.placa,
           t.ativo, t.bloqueio_saldo AS bloqueado
    FROM earlier_tags t JOIN earlier_merchants m USING (cod_grupo_ec)
    WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
),
later_merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-06-08 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
later_tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-06-08 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
later AS (
    SELECT DISTINCT t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident, t.data_alteracao, t.placa,
           t.ativo, t.bloqueio_saldo AS bloqueado
    FROM later_tags t JOIN later_merchants m USING (cod_grupo_ec)
    WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
)
SELECT id, cod_ec, CASE WHEN o.id IS NULL THEN 'I' WHEN n.id IS NULL THEN 'D' ELSE 'U' END AS op,
       n.tipo_ident, n.data_alteracao, n.placa, n.ativo, n.bloqueado
FROM earlier o FULL JOIN later n USING (id, cod_ec)
WHERE (o.id, o.tipo_ident, o.data_alteracao, o.placa, o.ativo, o.bloqueado)
    IS DISTINCT FROM (n.id, n.tipo_ident, n.data_alteracao, n.placa, n.ativo, n.bloqueado)
