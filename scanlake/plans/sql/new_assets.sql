-- Asset master: host tuples as first seen in load order.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
t AS (SELECT DISTINCT COALESCE(trim(f.ip), '') AS ip, COALESCE(f.dns, '') AS dns, COALESCE(f.os, '') AS os, COALESCE(f.trackingmethod, '') AS tracking_method, f.delivery_id, lo.o, lo.scan_date
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE COALESCE(trim(f.ip), '') IS NOT NULL),
m AS (SELECT *, min(o) OVER (PARTITION BY ip) AS fo FROM t),
last AS (SELECT max(o) AS mo FROM lo)
SELECT ip, dns, os, tracking_method, delivery_id AS load_id, CASE WHEN o = mo THEN 'New' ELSE 'Reported' END AS status,
       CASE WHEN o = mo THEN NULL ELSE scan_date END AS scan_date
FROM m, last WHERE o = fo
