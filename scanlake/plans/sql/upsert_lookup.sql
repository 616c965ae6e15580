-- Host store after upserting the host lookup of all findings.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
h AS (SELECT trim(f.ip) AS ip, f.dns,
             row_number() OVER (PARTITION BY trim(f.ip) ORDER BY COALESCE(lo.o, 4611686018427387904), f.line_no) AS rn
      FROM qid_findings f LEFT JOIN lo ON f.delivery_id = lo.delivery_id WHERE NOT (f.ip IS NULL OR trim(f.ip) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))),
hl AS (SELECT ip, COALESCE(dns, 'nan') AS hostname FROM h WHERE rn = 1)
SELECT ip, hostname, false AS updated FROM host_directory WHERE ip NOT IN (SELECT ip FROM hl)
UNION ALL SELECT ip, hostname, true FROM hl
