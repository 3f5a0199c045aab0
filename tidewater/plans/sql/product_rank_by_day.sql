-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key),
p AS (SELECT order_date, product_id, sum(amount) AS revenue FROM sales GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY order_date ORDER BY revenue DESC) AS INTEGER) AS rank FROM p)
SELECT order_date, product_id, revenue, rank FROM r WHERE rank <= 3
