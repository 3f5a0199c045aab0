-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT order_date, sum(amount) AS revenue, count(DISTINCT order_id) AS orders FROM sales GROUP BY order_date
