SELECT error_reason, count(*) AS error_count FROM rejections GROUP BY error_reason
