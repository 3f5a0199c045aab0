-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key),
g AS (SELECT customer_name, customer_email, sum(amount) AS revenue, count(DISTINCT order_id) AS orders FROM sales GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_name, customer_email) AS INTEGER) AS rank, customer_name, customer_email, revenue, orders
FROM g ORDER BY revenue DESC, customer_name, customer_email LIMIT 10
