SELECT event_id,
       CASE WHEN contains(subject, '/') THEN regexp_extract(subject, '[^/]*$') ELSE 'unknown' END AS document_id,
       coalesce(type, 'unknown') AS event_type,
       TRY_CAST(regexp_replace(time, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS event_timestamp
FROM doc_events
