-- after shared/star.sql
          FROM fact f JOIN dim d ON f.customer_key = d.customer_key)
SELECT * FROM dim
