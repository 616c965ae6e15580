-- Host store after upserting the first QID delivery's host lookup, plus its title lookup.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
s AS (SELECT * FROM qid_findings WHERE delivery_id = (SELECT delivery_id FROM lo WHERE o = 1)),
h AS (SELECT trim(ip) AS ip, dns, row_number() OVER (PARTITION BY trim(ip) ORDER BY line_no) AS rn FROM s WHERE NOT (ip IS NULL OR trim(ip) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))),
hl AS (SELECT ip, COALESCE(dns, 'nan') AS hostname FROM h WHERE rn = 1),
dir AS (SELECT ip, hostname FROM host_directory WHERE ip NOT IN (SELECT ip FROM hl) UNION ALL SELECT ip, hostname FROM hl),
t AS (SELECT CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END AS qid, title, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END ORDER BY line_no) AS rn
      FROM s WHERE CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END IS NOT NULL)
SELECT 'host' AS kind, ip AS item_key, hostname AS item_value FROM dir
UNION ALL SELECT 'title', CAST(qid AS VARCHAR), title FROM t WHERE rn = 1
