SELECT CAST(timezone('UTC', strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS day, CAST(count(DISTINCT regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS DOUBLE) AS customers_estimate
FROM orders_raw GROUP BY 1
