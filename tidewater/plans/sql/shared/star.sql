WITH latest AS (SELECT * FROM customer_changes
  QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY event_timestamp DESC, data DESC NULLS LAST) = 1),
source AS (SELECT * FROM (SELECT document_id AS customer_id, name, email, is_active, signup_date, event_timestamp AS ingestion_timestamp FROM (SELECT *,
         regexp_replace(n, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
         lower(regexp_replace(e, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email,
         a AS is_active,
         TRY_CAST(regexp_replace(s, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS signup_date
  FROM (
    SELECT *,
           CASE WHEN json_valid(data) THEN json_extract_string(data, '$.fields.name.stringValue') END AS n,
           CASE WHEN json_valid(data) THEN json_extract_string(data, '$.fields.email.stringValue') END AS e,
           CASE WHEN json_valid(data) AND json_type(data, '$.fields.active.booleanValue') = 'BOOLEAN'
                THEN json_extract(data, '$.fields.active.booleanValue')::BOOLEAN END AS a,
           CASE WHEN json_valid(data) THEN json_extract_string(data, '$.fields.signup_date.timestampValue') END AS s
    FROM latest
  ) raw_fields) c) l WHERE name IS NOT NULL AND name <> '' AND email LIKE '%@%.%' AND signup_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
merged AS (
  SELECT CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.customer_id ELSE t.customer_id END AS customer_id,
         CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.name ELSE t.name END AS name,
         CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.email ELSE t.email END AS email,
         CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.is_active ELSE t.is_active END AS is_active,
         CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.signup_date ELSE t.signup_date END AS signup_date,
         CASE WHEN t.customer_id IS NULL OR (s.customer_id IS NOT NULL AND s.ingestion_timestamp > t.ingestion_timestamp)
              THEN s.ingestion_timestamp ELSE t.ingestion_timestamp END AS ingestion_timestamp
  FROM customer_state t FULL OUTER JOIN source s ON t.customer_id = s.customer_id
),
deduped AS (SELECT id, customer_id, product_id, amount, order_date FROM orders_raw
  WHERE amount > 0 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_date DESC, amount DESC, customer_id DESC, product_id DESC) = 1),
loaded AS (SELECT * FROM (SELECT upper(regexp_replace(id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS order_id, regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer_id,
         upper(regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product_id, amount,
         timezone('UTC', strptime(regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS order_date, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_timestamp
  FROM deduped) o WHERE customer_id IN (SELECT customer_id FROM merged)),
dim AS (SELECT customer_id AS customer_key, customer_id, name AS customer_name, email AS customer_email, signup_date,
               TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_timestamp FROM merged WHERE is_active),
fact AS (SELECT order_id, customer_id AS customer_key, product_id, amount, order_date AS order_timestamp,
                CAST(order_date AS DATE) AS order_date, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_timestamp
         FROM loaded WHERE customer_id IN (SELECT customer_key FROM dim)),
sales AS (SELECT f.order_id, f.product_id, f.amount, f.order_date, d.customer_name, d.customer_email
