SELECT DISTINCT *, (sent_at AT TIME ZONE 'UTC')::DATE AS sent_day FROM tag_log
