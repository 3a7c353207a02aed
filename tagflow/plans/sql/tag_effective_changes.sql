WITH records AS (
    SELECT DISTINCT * FROM tag_log WHERE id IS NOT NULL
),
steps AS (
    SELECT *, lag(records) OVER (PARTITION BY id ORDER BY log_offset) AS earlier FROM records
),
assessed AS (
    SELECT *,
           concat_ws(
               ',',
               if(tipo_ident IS DISTINCT FROM earlier.tipo_ident, 'tipo_ident', NULL),
               if(data_alteracao IS DISTINCT FROM earlier.data_alteracao, 'data_alteracao', NULL),
               if(placa IS DISTINCT FROM earlier.placa, 'placa', NULL),
               if(ativo IS DISTINCT FROM earlier.ativo, 'ativo', NULL),
               if(bloqueio_temp IS DISTINCT FROM earlier.bloqueio_temp, 'bloqueio_temp', NULL),
               if(bloqueio_saldo IS DISTINCT FROM earlier.bloqueio_saldo, 'bloqueio_saldo', NULL),
               if(cod_grupo_ec IS DISTINCT FROM earlier.cod_grupo_ec, 'cod_grupo_ec', NULL)
           ) AS differing,
           CASE WHEN is_delete THEN if(NOT earlier.is_delete, 'D', NULL)
                WHEN coalesce(earlier.is_delete, true) THEN 'I'
                WHEN differing <> '' THEN 'U' END AS op
    FROM steps
)
SELECT log_offset, id, op, CASE WHEN op = 'U' THEN differing END AS changed,
       CASE WHEN NOT is_delete THEN tipo_ident END AS tipo_ident,
       CASE WHEN NOT is_delete THEN data_alteracao END AS data_alteracao,
       CASE WHEN NOT is_delete THEN placa END AS placa,
       CASE WHEN NOT is_delete THEN ativo END AS ativo,
       CASE WHEN NOT is_delete THEN bloqueio_temp END AS bloqueio_temp,
       CASE WHEN NOT is_delete THEN bloqueio_saldo END AS bloqueio_saldo,
       CASE WHEN NOT is_delete THEN cod_grupo_ec END AS cod_grupo_ec
FROM assessed
WHERE op IS NOT NULL
