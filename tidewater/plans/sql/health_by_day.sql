SELECT CAST(timezone('UTC', rejected_at) AS DATE) AS day, table_name, error_reason, count(*) AS error_count FROM rejections GROUP BY ALL
