SELECT id, log_offset, is_delete,
       CASE WHEN NOT is_delete THEN tipo_ident END AS tipo_ident,
       CASE WHEN NOT is_delete THEN data_alteracao END AS data_alteracao,
       CASE WHEN NOT is_delete THEN placa END AS placa,
       CASE WHEN NOT is_delete THEN ativo END AS ativo,
       CASE WHEN NOT is_delete THEN bloqueio_temp END AS bloqueio_temp,
       CASE WHEN NOT is_delete THEN bloqueio_saldo END AS bloqueio_saldo,
       CASE WHEN NOT is_delete THEN cod_grupo_ec END AS cod_grupo_ec
FROM tag_log
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1
