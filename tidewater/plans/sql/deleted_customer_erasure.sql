WITH newest AS (
  SELECT document_id, max({'at': event_timestamp, 'data': coalesce(data, '')}).data AS data FROM customer_changes GROUP BY document_id),
gone AS (SELECT document_id AS id FROM newest WHERE regexp_full_match(data, '\s*\{\s*\}\s*') AND document_id <> 'unknown')
SELECT 'customer_changes' AS table_name, document_id AS customer_id, count(*) AS rows_erased FROM customer_changes
WHERE document_id IN (FROM gone) AND NOT regexp_full_match(data, '\s*\{\s*\}\s*') GROUP BY ALL
UNION ALL
SELECT 'customer_state', customer_id, count(*) FROM customer_state WHERE customer_id IN (FROM gone) GROUP BY ALL
UNION ALL
SELECT 'rejections', record_key, count(rejected_payload) AS n FROM rejections
WHERE table_name = 'customers' AND record_key IN (FROM gone) GROUP BY ALL HAVING n > 0
