SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(DISTINCT document_id) AS documents
FROM customer_changes GROUP BY 1, 2
