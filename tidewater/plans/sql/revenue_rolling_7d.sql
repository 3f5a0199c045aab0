-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key),
d AS (SELECT order_date, sum(amount) AS revenue FROM sales GROUP BY order_date)
SELECT a.order_date, a.revenue, (SELECT sum(b.revenue) FROM d b WHERE b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date) AS revenue_7d FROM d a
