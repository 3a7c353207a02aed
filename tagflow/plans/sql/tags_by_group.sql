WITH records AS (
    SELECT DISTINCT * FROM tag_log WHERE id IS NOT NULL
),
known AS (
    SELECT id, log_offset, cod_grupo_ec AS out_key FROM records WHERE NOT is_delete
)
SELECT r.log_offset, known.out_key, r.id,
       CASE WHEN NOT is_delete THEN tipo_ident END AS tipo_ident,
       CASE WHEN NOT is_delete THEN data_alteracao END AS data_alteracao,
       CASE WHEN NOT is_delete THEN placa END AS placa,
       CASE WHEN NOT is_delete THEN ativo END AS ativo,
       CASE WHEN NOT is_delete THEN bloqueio_temp END AS bloqueio_temp,
       CASE WHEN NOT is_delete THEN bloqueio_saldo END AS bloqueio_saldo,
       CASE WHEN NOT is_delete THEN cod_grupo_ec END AS cod_grupo_ec,
       is_delete
FROM records r ASOF LEFT JOIN known ON r.id = known.id AND r.log_offset >= known.log_offset
