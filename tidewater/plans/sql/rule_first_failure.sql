WITH c AS (SELECT *,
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
    FROM customer_changes
  ) raw_fields)
SELECT document_id, event_timestamp, reason AS error_reason FROM (SELECT *, CASE WHEN name IS NULL OR name = '' THEN 'name_missing'
            WHEN email IS NOT NULL AND NOT (email LIKE '%@%.%') THEN 'email_invalid'
            WHEN signup_date IS NOT NULL AND signup_date > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'signup_in_future' END AS reason FROM c) r WHERE reason IS NOT NULL
