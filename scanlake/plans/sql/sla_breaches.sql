-- Open findings beyond the deadline of their severity, counted once in each environment of their host.
WITH so AS (SELECT *, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
s AS (SELECT k.* FROM k JOIN so USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
d AS (SELECT * FROM (VALUES (5, 15), (4, 30), (3, 90), (2, 180), (1, 365)) v(severity, days)),
a AS (SELECT s.*, nullif(lower(trim(split_part(dns, '.', 1))), '') AS host, date_diff('second',
             coalesce(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')),
             (SELECT max(scan_date) FROM scan_files WHERE dialect = 'qid')) // 86400 AS age FROM s WHERE vulnstatus <> 'Fixed'),
i AS (SELECT DISTINCT lower(trim(hostname)) AS host, lower(trim(env)) AS env FROM inventory WHERE trim(hostname) <> '')
SELECT env, ip, severity, count(*) AS breaches, max(age - days)::INT AS max_overdue_days FROM a JOIN d USING (severity) LEFT JOIN i USING (host)
WHERE age > days GROUP BY env, ip, severity
