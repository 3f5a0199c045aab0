SELECT upper(regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product_id, CAST(count(*) AS DOUBLE) AS lines_estimate
FROM orders_raw GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
