-- Severity-weighted score of open findings in each host's latest scan.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files),
r AS (SELECT trim(f.ip) AS ip, f.delivery_id, lo.o, trim(f.qid) AS q, trim(f.port) AS p, f.protocol, f.vulnstatus,
             COALESCE(CASE WHEN CASE WHEN regexp_full_match(trim(f.severity), '[0-9]+') THEN TRY_CAST(trim(f.severity) AS INTEGER) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(f.severity), '[0-9]+') THEN TRY_CAST(trim(f.severity) AS INTEGER) END END, 0) AS s
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE trim(f.ip) <> ''),
last AS (SELECT ip, max(o) AS mo FROM r GROUP BY ip),
lr AS (SELECT r.* FROM r JOIN last ON r.ip = last.ip AND r.o = last.mo),
op AS (SELECT ip, q, p, protocol, max(s) AS s FROM lr WHERE vulnstatus <> 'Fixed' GROUP BY ip, q, p, protocol),
h AS (SELECT ip, any_value(delivery_id) AS latest_delivery_id FROM lr GROUP BY ip),
risk AS (
SELECT h.ip, h.latest_delivery_id, count(op.ip) AS open_findings,
       CAST(COALESCE(sum(CASE WHEN op.s >= 1 THEN CAST(pow(2, op.s - 1) AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS score,
       CAST(max(CASE WHEN op.s >= 1 THEN op.s END) AS INTEGER) AS max_severity
FROM h LEFT JOIN op ON h.ip = op.ip GROUP BY h.ip, h.latest_delivery_id)
SELECT * FROM risk
