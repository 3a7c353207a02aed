SELECT DISTINCT *
FROM tag_log
WHERE log_offset >= (SELECT (min(log_offset) + max(log_offset)) // 2 FROM tag_log)
