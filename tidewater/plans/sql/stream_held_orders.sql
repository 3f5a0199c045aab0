WITH fields AS (
  SELECT document_id, event_timestamp, json_extract_string(doc, '$.fields.name.stringValue') AS name, json_extract_string(doc, '$.fields.email.stringValue') AS email,
         TRY_CAST(regexp_replace(json_extract_string(doc, '$.fields.signup_date.timestampValue'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS signup_date
  FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS doc FROM customer_changes)),
known AS (
  SELECT document_id, min(event_timestamp) AS known_at FROM fields
  WHERE regexp_matches(name, '[^\s\p{Z}]') AND email LIKE '%@%.%' AND signup_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY document_id),
lines AS (
  SELECT DISTINCT *, regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer,
         try_strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS ordered_at
  FROM orders_raw WHERE amount > 0 AND NOT isnan(amount))
SELECT id, customer_id, product_id, amount, order_date, known_at, (epoch_us(known_at) - epoch_us(ordered_at)) // 1000000 AS waited_seconds
FROM lines JOIN known ON customer = document_id
WHERE customer NOT IN (SELECT customer_id FROM customer_state) AND known_at > ordered_at
