SELECT event_id, subject, type, time, database FROM doc_events
WHERE type = 'doc.v1.written' AND database = '(default)' AND regexp_matches(subject, '^documents/customers/[^/]+$')
