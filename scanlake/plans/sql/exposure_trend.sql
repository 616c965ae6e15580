-- State of every finding key at every month's end, compared with the month before.
WITH so AS (SELECT *, date_trunc('month', scan_date)::DATE AS m, row_number() OVER (ORDER BY scan_date, arrived_at, delivery_id) AS o
            FROM scan_files WHERE dialect = 'qid' AND scan_date IS NOT NULL),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM so)),
e AS (SELECT months.m, ip, qid, port, protocol, severity, vulnstatus FROM k JOIN so USING (delivery_id) JOIN months ON so.m <= months.m
      QUALIFY row_number() OVER (PARTITION BY months.m, ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
op AS (SELECT * FROM e WHERE vulnstatus <> 'Fixed'),
moves AS (SELECT a.m AS month, a.severity, 1 AS n, (b.m IS NULL)::INT AS opened, 0 AS closed
          FROM op a JOIN months USING (m) LEFT JOIN op b ON b.m = months.before AND (a.ip, a.qid, a.port, a.protocol) = (b.ip, b.qid, b.port, b.protocol)
               AND a.severity IS NOT DISTINCT FROM b.severity
          UNION ALL
          SELECT months.m, b.severity, 0, 0, 1 FROM op b JOIN months ON months.before = b.m
          WHERE NOT EXISTS (SELECT 1 FROM op a WHERE a.m = months.m AND (a.ip, a.qid, a.port, a.protocol) = (b.ip, b.qid, b.port, b.protocol)
                            AND a.severity IS NOT DISTINCT FROM b.severity))
SELECT month, severity, sum(n) AS open_findings, sum(opened) AS opened, sum(closed) AS closed FROM moves GROUP BY month, severity
