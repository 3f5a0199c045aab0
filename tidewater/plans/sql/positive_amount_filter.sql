SELECT id, customer_id, product_id, amount, order_date FROM orders_raw WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'
