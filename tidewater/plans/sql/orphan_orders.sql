SELECT id, customer_id, product_id, amount, order_date FROM orders_raw WHERE customer_id NOT IN (SELECT customer_id FROM customer_state)
