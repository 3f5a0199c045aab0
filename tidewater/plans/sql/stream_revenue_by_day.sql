WITH p AS (SELECT DISTINCT id, customer_id, product_id, amount, order_date FROM orders_raw WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'),
d AS (SELECT *, CAST(timezone('UTC', strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM p)
SELECT day, sum(amount) AS revenue, count(*) AS lines, count(DISTINCT upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS orders FROM d GROUP BY day
