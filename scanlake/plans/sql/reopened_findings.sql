-- Finding keys fixed in one delivery and open in a later one.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol, f.vulnstatus, lo.o, f.delivery_id FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
ff AS (SELECT ip, qid, port, protocol, min(o) AS fo FROM k WHERE vulnstatus = 'Fixed' GROUP BY ip, qid, port, protocol),
ro AS (SELECT k.ip, k.qid, k.port, k.protocol, min(k.o) AS ro FROM k JOIN ff USING (ip, qid, port, protocol)
       WHERE k.vulnstatus <> 'Fixed' AND k.o > ff.fo GROUP BY k.ip, k.qid, k.port, k.protocol)
SELECT ro.ip, ro.qid, ro.port, ro.protocol, a.delivery_id AS fixed_delivery_id, b.delivery_id AS reopened_delivery_id
FROM ro JOIN ff USING (ip, qid, port, protocol) JOIN lo a ON a.o = ff.fo JOIN lo b ON b.o = ro.ro
