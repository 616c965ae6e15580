-- Host-store names that disagree with the latest scan of the address.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files),
r AS (SELECT trim(f.ip) AS ip, f.delivery_id, lo.o, f.line_no, f.dns FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id
      WHERE trim(f.ip) <> ''),
x AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY o DESC, line_no) AS rn FROM r),
l AS (SELECT ip, delivery_id, dns FROM x WHERE rn = 1),
j AS (SELECT d.ip,
             CASE WHEN d.hostname IS NULL OR trim(d.hostname) = '' OR lower(d.hostname) = 'nan' THEN NULL ELSE d.hostname END AS stored_name,
             CASE WHEN trim(l.dns) <> '' THEN l.dns END AS scanned_name, l.delivery_id AS latest_delivery_id
      FROM host_directory d JOIN l ON l.ip = d.ip),
k AS (SELECT *, CASE WHEN stored_name IS NULL AND scanned_name IS NOT NULL THEN 'missing_in_store'
                     WHEN stored_name IS NOT NULL AND scanned_name IS NULL THEN 'missing_in_scan'
                     WHEN lower(stored_name) <> lower(scanned_name) THEN 'changed' END AS kind FROM j)
SELECT * FROM k WHERE kind IS NOT NULL
