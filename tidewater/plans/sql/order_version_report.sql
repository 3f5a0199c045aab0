WITH v AS (SELECT id, customer_id, product_id, amount, order_date, count(*) AS n FROM orders_raw GROUP BY ALL),
per_id AS (SELECT id, sum(n)::BIGINT AS lines, count(*) AS versions FROM v GROUP BY id HAVING count(*) > 1),
kept AS (SELECT id, customer_id, product_id, amount, order_date FROM orders_raw
  WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_date DESC, amount DESC, customer_id DESC, product_id DESC) = 1)
SELECT p.id, p.lines, p.versions, k.order_date AS kept_order_date FROM per_id p LEFT JOIN kept k ON p.id = k.id
