-- R7 asset master keyed on the asset address.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'r7'),
t AS (SELECT DISTINCT COALESCE(trim(f.assetipaddress), '') AS assetipaddress, COALESCE(f.assetname, '') AS assetname, COALESCE(f.assetosname, '') AS assetosname, f.delivery_id, lo.o, lo.scan_date
      FROM r7_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE COALESCE(trim(f.assetipaddress), '') IS NOT NULL),
m AS (SELECT *, min(o) OVER (PARTITION BY assetipaddress) AS fo FROM t),
last AS (SELECT max(o) AS mo FROM lo)
SELECT assetipaddress, assetname, assetosname, delivery_id AS load_id, CASE WHEN o = mo THEN 'New' ELSE 'Reported' END AS status,
       CASE WHEN o = mo THEN NULL ELSE scan_date END AS scan_date
FROM m, last WHERE o = fo
