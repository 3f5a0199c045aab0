SELECT c.document_id, c.event_timestamp, s.ingestion_timestamp AS held_timestamp
FROM customer_changes c JOIN customer_state s ON c.document_id = s.customer_id
WHERE c.event_timestamp <= s.ingestion_timestamp
