WITH latest AS (SELECT * FROM customer_changes WHERE event_timestamp <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY event_timestamp DESC, data DESC NULLS LAST) = 1)
SELECT document_id AS customer_id, name, email, is_active, signup_date, event_timestamp AS ingestion_timestamp FROM (SELECT *,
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
  ) raw_fields) c
