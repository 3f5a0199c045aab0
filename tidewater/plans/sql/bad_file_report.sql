WITH routed AS (SELECT * FROM order_files WHERE starts_with(path, 'batch_uploads/orders/') AND ends_with(path, '.csv')),
split_lines AS (SELECT path, uploaded_at, string_split(content, chr(10)) AS ls FROM routed),
lines AS (SELECT path, uploaded_at, i AS line_no, regexp_replace(ls[i], '\r$', '') AS line
          FROM split_lines, generate_series(1, len(ls)) AS g(i)),
data AS (SELECT *, string_split(line, ',') AS f FROM lines WHERE line_no > 1 AND line <> ''),
flagged AS (SELECT *, (len(f) <> 5 OR list_contains(f, '')
                       OR NOT coalesce(regexp_matches(f[4], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$|^NaN$'), false)) AS bad
            FROM data)
SELECT path, uploaded_at, count(*) FILTER (WHERE bad) AS bad_lines, min(line_no) FILTER (WHERE bad) AS first_bad_line
FROM flagged GROUP BY path, uploaded_at HAVING count(*) FILTER (WHERE bad) > 0
