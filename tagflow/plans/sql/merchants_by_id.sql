SELECT DISTINCT id AS out_key, * FROM merchant_log WHERE id IS NOT NULL
