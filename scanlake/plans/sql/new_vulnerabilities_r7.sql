-- R7 vulnerability master keyed on rapid id.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'r7'),
t AS (SELECT DISTINCT CASE WHEN trim(f.rapidid) <> '' THEN trim(f.rapidid) END AS rapidid, COALESCE(f.vulnerabilitytitle, '') AS vulnerabilitytitle, COALESCE(f.vulnerabilityseveritylevel, '') AS vulnerabilityseveritylevel, COALESCE(f.vulnerabilityreference, '') AS vulnerabilityreference, COALESCE(f.vulnerabilitysolution, '') AS vulnerabilitysolution, f.delivery_id, lo.o, lo.scan_date
      FROM r7_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE CASE WHEN trim(f.rapidid) <> '' THEN trim(f.rapidid) END IS NOT NULL),
m AS (SELECT *, min(o) OVER (PARTITION BY rapidid) AS fo FROM t),
last AS (SELECT max(o) AS mo FROM lo)
SELECT rapidid, vulnerabilitytitle, vulnerabilityseveritylevel, vulnerabilityreference, vulnerabilitysolution, delivery_id AS load_id, CASE WHEN o = mo THEN 'New' ELSE 'Reported' END AS status,
       CASE WHEN o = mo THEN NULL ELSE scan_date END AS scan_date
FROM m, last WHERE o = fo
