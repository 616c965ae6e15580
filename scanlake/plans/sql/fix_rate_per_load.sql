-- Findings, fixed and open rows per QID delivery, copies counted once.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
d AS (SELECT DISTINCT delivery_id, line_no, vulnstatus FROM qid_findings),
p AS (SELECT delivery_id, count(*) AS findings, count(*) FILTER (WHERE vulnstatus = 'Fixed') AS fixed FROM d GROUP BY delivery_id)
SELECT lo.delivery_id, lo.o AS load_order, COALESCE(p.findings, 0) AS findings, COALESCE(p.fixed, 0) AS fixed,
       COALESCE(p.findings, 0) - COALESCE(p.fixed, 0) AS open,
       CASE WHEN p.findings > 0 THEN p.fixed / p.findings END AS fixed_share
FROM lo LEFT JOIN p ON p.delivery_id = lo.delivery_id
