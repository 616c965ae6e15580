-- Latest state of every finding key from the newest scan reporting it.
WITH so AS (SELECT delivery_id, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol, f.vulnstatus, f.severity, f.delivery_id, f.line_no, so.o
      FROM qid_findings f JOIN so ON f.delivery_id = so.delivery_id WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) AS rn FROM k)
SELECT ip, qid, port, protocol, vulnstatus, CASE WHEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END END AS severity, delivery_id AS last_delivery_id,
       vulnstatus <> 'Fixed' AS open
FROM r WHERE rn = 1
