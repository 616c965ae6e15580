-- Hosts and addresses whose latest reporting delivery is 30 days or more behind the newest one.
WITH f AS (SELECT delivery_id, trim(ip) AS ip, dns FROM qid_findings UNION ALL SELECT delivery_id, trim(assetipaddress), assetname FROM r7_findings),
r AS (SELECT delivery_id, 'address' AS kind, ip AS item FROM f UNION ALL SELECT delivery_id, 'host', lower(trim(split_part(dns, '.', 1))) FROM f),
l AS (SELECT kind, item, folder, arrived_at FROM r JOIN scan_files USING (delivery_id)
      QUALIFY row_number() OVER (PARTITION BY kind, item ORDER BY arrived_at DESC, delivery_id DESC) = 1),
w AS (SELECT 'host' AS kind, lower(trim(hostname)) AS item FROM inventory UNION SELECT 'address', trim(ip) FROM host_directory)
SELECT kind, item, folder, arrived_at AS last_arrived FROM w LEFT JOIN l USING (kind, item)
WHERE item <> '' AND (arrived_at IS NULL OR (SELECT max(arrived_at) FROM scan_files) - arrived_at >= INTERVAL 30 DAY)
