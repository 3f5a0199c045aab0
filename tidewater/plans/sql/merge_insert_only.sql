WITH t AS (SELECT * FROM (SELECT upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS order_id, regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer_id,
         upper(regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product_id, amount,
         timezone('UTC', strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS order_date, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_timestamp
  FROM (SELECT * FROM orders_raw WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%') p) x
           WHERE order_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
s AS (SELECT upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS order_id, regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer_id,
         upper(regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product_id, amount,
         timezone('UTC', strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS order_date, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_timestamp
  FROM (SELECT * FROM orders_raw WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%') p)
SELECT * FROM t UNION ALL SELECT * FROM s WHERE order_id NOT IN (SELECT order_id FROM t)
