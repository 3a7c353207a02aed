WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(data_alteracao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(data_alteracao, '%Y-%m-%d %H:%M:%S') END AS changed_at
    FROM tag_log
)
SELECT 'merchant' AS kind, log_offset, 'no_id' AS rule_name, id FROM merchant_log WHERE id IS NULL
UNION
SELECT 'tag', log_offset, 'no_id', id FROM tag_log WHERE id IS NULL
UNION
SELECT 'merchant', log_offset, 'null_field', id FROM merchant_log
WHERE NOT is_delete AND (cod_ec IS NULL OR tipo_ec IS NULL OR liberado_operacao IS NULL OR
    cod_grupo_ec IS NULL)
UNION
SELECT 'tag', log_offset, 'null_field', id FROM tag_log
WHERE NOT is_delete AND (tipo_ident IS NULL OR data_alteracao IS NULL OR placa IS NULL OR
    ativo IS NULL OR bloqueio_temp IS NULL OR bloqueio_saldo IS NULL OR
    cod_grupo_ec IS NULL)
UNION
SELECT 'merchant', log_offset, 'bad_flag', id FROM merchant_log
WHERE NOT is_delete AND liberado_operacao NOT IN (0, 1)
UNION
SELECT 'tag', log_offset, 'bad_date', id FROM timed
WHERE NOT is_delete AND data_alteracao IS NOT NULL AND changed_at IS NULL
