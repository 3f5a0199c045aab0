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
)
SELECT a.customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'inserted'
            WHEN a.ingestion_timestamp IS DISTINCT FROM b.ingestion_timestamp THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN b.customer_id IS NOT NULL AND a.ingestion_timestamp IS DISTINCT FROM b.ingestion_timestamp
            THEN list_filter([CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
                              CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END,
                              CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
                              CASE WHEN a.signup_date IS DISTINCT FROM b.signup_date THEN 'signup_date' END], lambda x: x IS NOT NULL)
            ELSE []::VARCHAR[] END AS changed_columns
FROM merged a LEFT JOIN customer_state b ON a.customer_id = b.customer_id
