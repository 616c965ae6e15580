-- Both masters summarised per key.
WITH a AS (WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
t AS (SELECT DISTINCT COALESCE(trim(f.ip), '') AS ip, COALESCE(f.dns, '') AS dns, COALESCE(f.os, '') AS os, COALESCE(f.trackingmethod, '') AS tracking_method, f.delivery_id, lo.o, lo.scan_date
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE COALESCE(trim(f.ip), '') IS NOT NULL),
m AS (SELECT *, min(o) OVER (PARTITION BY ip) AS fo FROM t),
last AS (SELECT max(o) AS mo FROM lo)
SELECT ip, dns, os, tracking_method, delivery_id AS load_id, CASE WHEN o = mo THEN 'New' ELSE 'Reported' END AS status,
       CASE WHEN o = mo THEN NULL ELSE scan_date END AS scan_date
FROM m, last WHERE o = fo),
v AS (WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
t AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(f.title, '') AS title, COALESCE(f.vulnstatus, '') AS vulnstatus, COALESCE(f.type, '') AS type, COALESCE(f.severity, '') AS severity, COALESCE(f.cveid, '') AS cveid, COALESCE(f.vendorreference, '') AS vendorreference, COALESCE(f.pcivuln, '') AS pcivuln, COALESCE(f.category, '') AS category, COALESCE(f.threat, '') AS threat, COALESCE(f.impact, '') AS impact, COALESCE(f.solution, '') AS solution, f.delivery_id, lo.o, lo.scan_date
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
m AS (SELECT *, min(o) OVER (PARTITION BY qid) AS fo FROM t),
last AS (SELECT max(o) AS mo FROM lo)
SELECT qid, title, vulnstatus, type, severity, cveid, vendorreference, pcivuln, category, threat, impact, solution, delivery_id AS load_id, CASE WHEN o = mo THEN 'New' ELSE 'Reported' END AS status,
       CASE WHEN o = mo THEN NULL ELSE scan_date END AS scan_date
FROM m, last WHERE o = fo)
SELECT 'asset' AS master, ip AS item_key, any_value(load_id) AS first_load_id, count(*) AS tuples,
       any_value(status) AS status, any_value(scan_date) AS scan_date FROM a GROUP BY ip
UNION ALL
SELECT 'vulnerability', CAST(qid AS VARCHAR), any_value(load_id), count(*), any_value(status), any_value(scan_date)
FROM v GROUP BY qid
