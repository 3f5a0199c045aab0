SELECT document_id, event_type, event_timestamp, data FROM customer_changes ORDER BY event_timestamp DESC, document_id ASC
