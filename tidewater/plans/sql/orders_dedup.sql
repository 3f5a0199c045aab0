SELECT id, customer_id, product_id, amount, order_date FROM orders_raw
  WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_date DESC, amount DESC, customer_id DESC, product_id DESC) = 1
