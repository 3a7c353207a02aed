SELECT DISTINCT * FROM merchant_log
