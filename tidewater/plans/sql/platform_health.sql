SELECT table_name, error_reason, count(*) AS error_count, max(rejected_at) AS last_error_detected FROM rejections GROUP BY ALL
