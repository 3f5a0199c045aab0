-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT sum(amount) AS revenue, count(DISTINCT order_id) AS orders, sum(amount) / nullif(count(DISTINCT order_id), 0) AS average_ticket FROM sales
