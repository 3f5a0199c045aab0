-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT customer_key, count(DISTINCT order_id) AS orders, sum(amount) AS revenue, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
FROM fact GROUP BY customer_key
