SELECT document_id, event_timestamp, data, count(*) AS copies
FROM customer_changes GROUP BY document_id, event_type, event_timestamp, data HAVING count(*) > 1
