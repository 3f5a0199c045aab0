-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers
FROM fact GROUP BY 1
