WITH merchants AS (
    SELECT * FROM merchant_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
)
SELECT DISTINCT t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident, t.data_alteracao, t.placa,
       t.ativo, t.bloqueio_saldo AS bloqueado
FROM tags t JOIN merchants m USING (cod_grupo_ec)
WHERE m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
