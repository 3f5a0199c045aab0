WITH r AS (SELECT * FROM rejections WHERE table_name = 'customers' AND error_reason = 'signup_in_future'),
c AS (SELECT *,
         regexp_replace(n, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
         lower(regexp_replace(e, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email,
         a AS is_active,
         TRY_CAST(regexp_replace(s, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS signup_date
  FROM (
    SELECT *,
           CASE WHEN json_valid(rejected_payload) THEN json_extract_string(rejected_payload, '$.fields.name.stringValue') END AS n,
           CASE WHEN json_valid(rejected_payload) THEN json_extract_string(rejected_payload, '$.fields.email.stringValue') END AS e,
           CASE WHEN json_valid(rejected_payload) AND json_type(rejected_payload, '$.fields.active.booleanValue') = 'BOOLEAN'
                THEN json_extract(rejected_payload, '$.fields.active.booleanValue')::BOOLEAN END AS a,
           CASE WHEN json_valid(rejected_payload) THEN json_extract_string(rejected_payload, '$.fields.signup_date.timestampValue') END AS s
    FROM r
  ) raw_fields)
SELECT record_key, rejected_at, signup_date FROM c
WHERE json_valid(rejected_payload) AND name IS NOT NULL AND name <> '' AND email LIKE '%@%.%' AND signup_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
