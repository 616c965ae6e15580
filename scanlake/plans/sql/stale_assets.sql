-- Hosts last scanned more than 90 days before the newest scan.
WITH h AS (SELECT trim(ip) AS ip, delivery_id FROM qid_findings
           UNION SELECT trim(assetipaddress) AS ip, delivery_id FROM r7_findings),
l AS (SELECT h.ip, max(s.scan_date) AS last_scan FROM h JOIN scan_files s ON h.delivery_id = s.delivery_id
      WHERE h.ip <> '' AND s.scan_date IS NOT NULL GROUP BY h.ip),
ref AS (SELECT max(scan_date) AS r FROM scan_files)
SELECT ip, last_scan, CAST(floor((epoch(r) - epoch(last_scan)) / 86400) AS INTEGER) AS days_since
FROM l, ref WHERE epoch(r) - epoch(last_scan) > 90 * 86400
