SELECT DISTINCT * FROM tag_log
