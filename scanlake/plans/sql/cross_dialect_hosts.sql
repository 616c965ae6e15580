-- Hosts across both dialects: rows per dialect and first arrival.
WITH r AS (SELECT trim(ip) AS ip, delivery_id, 1 AS q, 0 AS s FROM qid_findings
           UNION ALL SELECT trim(assetipaddress), delivery_id, 0, 1 FROM r7_findings)
SELECT r.ip, CAST(sum(q) AS BIGINT) AS qid_rows, CAST(sum(s) AS BIGINT) AS r7_rows, min(f.arrived_at) AS first_arrival
FROM r LEFT JOIN scan_files f ON r.delivery_id = f.delivery_id WHERE r.ip <> '' GROUP BY r.ip
