-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT order_id, product_id, amount, order_date, customer_name, CASE WHEN customer_email IS NULL THEN NULL
            WHEN regexp_matches(customer_email, '^[^@]+@[^@]+$') THEN 'XXXXX@' || split_part(customer_email, '@', 2)
            ELSE sha256(customer_email) END AS customer_email FROM sales
