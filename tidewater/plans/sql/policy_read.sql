SELECT customer_id, name, CASE WHEN email IS NULL THEN NULL
            WHEN regexp_matches(email, '^[^@]+@[^@]+$') THEN 'XXXXX@' || split_part(email, '@', 2)
            ELSE sha256(email) END AS email, is_active, signup_date, ingestion_timestamp FROM customer_state
