WITH states AS (
    SELECT *, coalesce(min(sent_at) OVER newer, TIMESTAMPTZ 'infinity') AS replaced_at
    FROM (SELECT DISTINCT * FROM merchant_log WHERE id IS NOT NULL)
    WINDOW newer AS (
        PARTITION BY id ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
),
enabled AS (
    SELECT id, epoch_us(sent_at) AS starts,
           epoch_us(least(replaced_at, TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS ends
    FROM states
    WHERE NOT is_delete AND liberado_operacao = 1 AND sent_at < replaced_at
),
months AS (
    SELECT m::DATE AS month_start, epoch_us(m) AS opens, epoch_us(m + INTERVAL 1 MONTH) AS closes
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) r(m)
)
SELECT id, month_start,
       sum(least(ends, closes) - greatest(starts, opens))::BIGINT AS enabled_micros,
       enabled_micros / (closes - opens) AS enabled_share
FROM enabled JOIN months ON starts < closes AND ends > opens
GROUP BY id, month_start, opens, closes
