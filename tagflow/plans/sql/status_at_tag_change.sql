WITH states AS (
    SELECT *, coalesce(min(sent_at) OVER newer, TIMESTAMPTZ 'infinity') AS replaced_at
    FROM (SELECT DISTINCT * FROM merchant_log WHERE id IS NOT NULL)
    WINDOW newer AS (
        PARTITION BY id ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT DISTINCT t.log_offset, t.sent_at, t.id, m.cod_ec, t.id AS id_ident, t.tipo_ident,
       t.data_alteracao, t.placa, t.ativo, t.bloqueio_saldo AS bloqueado
FROM tag_log t
JOIN states m
    ON m.cod_grupo_ec = t.cod_grupo_ec AND m.sent_at <= t.sent_at AND t.sent_at < m.replaced_at
WHERE t.id IS NOT NULL AND NOT t.is_delete
    AND NOT m.is_delete AND m.liberado_operacao = 1 AND m.cod_ec IS NOT NULL
