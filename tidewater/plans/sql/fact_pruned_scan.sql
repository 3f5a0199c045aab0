-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT * FROM fact WHERE order_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AND product_id = 'PROD-01'
