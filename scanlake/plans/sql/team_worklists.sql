-- Open findings by team, numbered in the order in which they are to be fixed.
WITH so AS (SELECT *, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
s AS (SELECT k.* FROM k JOIN so USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
o AS (SELECT *, nullif(trim(team), '') AS t, coalesce(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')) AS f FROM s WHERE vulnstatus IS DISTINCT FROM 'Fixed')
SELECT t AS team, row_number() OVER (PARTITION BY t ORDER BY severity DESC NULLS LAST, f NULLS LAST, ip, qid, port, protocol) AS position,
       ip, qid, port, protocol, severity, f AS firstdetected, title, solution FROM o
