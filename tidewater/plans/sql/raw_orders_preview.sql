SELECT id, customer_id, product_id, amount, order_date FROM orders_raw ORDER BY id, customer_id, product_id, order_date, amount LIMIT 10
