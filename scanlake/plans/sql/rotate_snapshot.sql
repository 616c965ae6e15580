-- Final current and previous snapshots after rotating every QID delivery.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
mo AS (SELECT max(o) AS m FROM lo),
c AS (SELECT delivery_id, count(*) AS rows FROM qid_findings GROUP BY delivery_id)
SELECT CASE WHEN lo.o = mo.m THEN 'current' ELSE 'previous' END AS snapshot, lo.delivery_id, c.rows
FROM lo JOIN c ON lo.delivery_id = c.delivery_id, mo
