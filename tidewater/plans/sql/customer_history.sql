SELECT event_timestamp,
       CASE WHEN json_valid(data) THEN json_extract_string(data, '$.fields.name.stringValue') END AS name,
       CASE WHEN json_valid(data) THEN json_extract_string(data, '$.fields.email.stringValue') END AS email,
       data
FROM customer_changes WHERE document_id = 'cust-1001' ORDER BY event_timestamp DESC
