-- One alert per host: the first QID delivery in arrival order holding it.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
r AS (SELECT trim(f.ip) AS ip, f.delivery_id, lo.arrived_at, lo.o, f.line_no, f.dns
      FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id WHERE trim(f.ip) <> ''),
x AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY o, line_no) AS rn FROM r)
SELECT ip, delivery_id AS alert_delivery_id, arrived_at AS alert_time, dns FROM x WHERE rn = 1
