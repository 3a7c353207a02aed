WITH RECURSIVE plated AS (
    SELECT *, CASE WHEN regexp_full_match(translate(placa, ' -', ''),
                                          '[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}')
                   THEN upper(translate(placa, ' -', '')) END AS plate
    FROM tag_log
    WHERE id IS NOT NULL AND NOT is_delete
),
firsts AS (
    SELECT * FROM plated
    WHERE plate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset) = 1
),
links AS (
    SELECT f.id, p.id AS previous_id
    FROM firsts f ASOF LEFT JOIN plated p ON p.plate = f.plate AND f.log_offset > p.log_offset
),
chains AS (
    SELECT id, previous_id, id AS root_id, 0::BIGINT AS depth FROM links WHERE previous_id IS NULL
    UNION ALL
    SELECT l.id, l.previous_id, c.root_id, c.depth + 1
    FROM links l JOIN chains c ON c.id = l.previous_id
)
SELECT * FROM chains
