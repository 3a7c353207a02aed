WITH tags AS (
    SELECT * FROM tag_log
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1 AND NOT is_delete
),
rosters AS (
    SELECT * FROM group_log
    QUALIFY row_number() OVER (PARTITION BY cod_grupo_ec ORDER BY log_offset DESC) = 1
),
entries AS (
    SELECT cod_grupo_ec, unnest(ecs).cod_ec AS cod_ec, generate_subscripts(ecs, 1) AS place
    FROM rosters
)
SELECT id, (place - 1)::INTEGER AS ec_pos, cod_ec, id AS id_ident, tipo_ident, data_alteracao,
       placa, ativo, bloqueio_saldo AS bloqueado
FROM tags JOIN entries USING (cod_grupo_ec)
