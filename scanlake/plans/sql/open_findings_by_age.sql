-- Open finding keys of the latest state per severity and age band.
WITH so AS (SELECT delivery_id, scan_date, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol, f.vulnstatus, f.severity, f.firstdetected, f.line_no, so.o, so.scan_date
      FROM qid_findings f JOIN so ON f.delivery_id = so.delivery_id WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) AS rn FROM k),
l AS (SELECT CASE WHEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END END AS severity,
             floor((epoch(scan_date) - epoch(COALESCE(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')))) / 86400) AS age
      FROM r WHERE rn = 1 AND vulnstatus <> 'Fixed')
SELECT severity, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                      WHEN age <= 180 THEN '91-180' ELSE 'over 180' END AS age_band, count(*) AS open_findings
FROM l GROUP BY 1, 2
