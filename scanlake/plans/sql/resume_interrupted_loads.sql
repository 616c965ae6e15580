-- Interrupted ledger loads and whether a delivery finished them.
WITH single AS (SELECT file_name FROM load_ledger GROUP BY file_name HAVING count(*) = 1),
i AS (SELECT l.load_id, l.file_name, l.status AS old_status FROM load_ledger l JOIN single ON l.file_name = single.file_name
      WHERE l.status IN ('I', 'R', 'L', 'P')),
d AS (SELECT file_name, delivery_id, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) AS rn
      FROM scan_files WHERE dialect = 'qid'),
c AS (SELECT delivery_id, count(*) AS n FROM qid_findings GROUP BY delivery_id)
SELECT i.load_id, i.file_name, i.old_status, d.delivery_id IS NOT NULL AS resumed,
       CASE WHEN d.delivery_id IS NOT NULL THEN COALESCE(c.n, 0) END AS rows_loaded,
       CASE WHEN d.delivery_id IS NOT NULL THEN 'C' ELSE i.old_status END AS new_status
FROM i LEFT JOIN d ON d.file_name = i.file_name AND d.rn = 1 LEFT JOIN c ON c.delivery_id = d.delivery_id
