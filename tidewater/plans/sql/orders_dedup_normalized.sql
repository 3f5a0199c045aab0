SELECT upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS order_id, id, customer_id, product_id, amount, order_date
FROM orders_raw WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'
QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                           ORDER BY order_date DESC, amount DESC, customer_id DESC, product_id DESC, id DESC) = 1
