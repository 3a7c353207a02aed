WITH records AS (
    SELECT DISTINCT * FROM merchant_log WHERE id IS NOT NULL
),
known AS (
    SELECT id, log_offset, cod_ec AS out_key FROM records WHERE NOT is_delete
)
SELECT r.log_offset, known.out_key, r.id,
       CASE WHEN NOT is_delete THEN cod_ec END AS cod_ec,
       CASE WHEN NOT is_delete THEN tipo_ec END AS tipo_ec,
       CASE WHEN NOT is_delete THEN liberado_operacao END AS liberado_operacao,
       CASE WHEN NOT is_delete THEN cod_grupo_ec END AS cod_grupo_ec,
       is_delete
FROM records r ASOF LEFT JOIN known ON r.id = known.id AND r.log_offset >= known.log_offset
