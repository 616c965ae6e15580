-- Finding keys of each scan against the scan before it in the same folder.
WITH k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
f AS (SELECT * FROM scan_files WHERE dialect = 'qid' QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1),
c AS (SELECT delivery_id, lag(delivery_id) OVER (PARTITION BY folder ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS previous_delivery_id
      FROM f WHERE delivery_id IN (SELECT delivery_id FROM qid_findings)),
s AS (SELECT delivery_id, ip, qid, port, protocol, vulnstatus <> 'Fixed' AS open FROM k
      QUALIFY row_number() OVER (PARTITION BY delivery_id, ip, qid, port, protocol ORDER BY line_no DESC) = 1),
now AS (SELECT c.delivery_id AS scan, s.* FROM c JOIN s USING (delivery_id)),
old AS (SELECT c.delivery_id AS scan, s.* FROM c JOIN s ON s.delivery_id = c.previous_delivery_id),
x AS (SELECT coalesce(now.scan, old.scan) AS scan, now.open AS n, coalesce(old.open, false) AS b
      FROM now FULL JOIN old ON now.scan = old.scan AND (now.ip, now.qid, now.port, now.protocol) = (old.ip, old.qid, old.port, old.protocol))
SELECT delivery_id, any_value(previous_delivery_id) AS previous_delivery_id, count(*) FILTER (n AND NOT b) AS appeared, count(*) FILTER (n AND b) AS still_open,
       count(*) FILTER (NOT n AND b) AS fixed, count(*) FILTER (n IS NULL AND b) AS vanished
FROM c LEFT JOIN x ON scan = delivery_id GROUP BY delivery_id
