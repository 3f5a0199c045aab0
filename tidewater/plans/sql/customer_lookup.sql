SELECT customer_id, name, email, is_active, signup_date, ingestion_timestamp FROM customer_state WHERE customer_id = 'cust-1001'
