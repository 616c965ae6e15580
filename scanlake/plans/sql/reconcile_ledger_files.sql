-- Ledger entries matched to delivered files by name.
WITH l AS (SELECT file_name, count(*) AS n FROM load_ledger GROUP BY file_name),
d AS (SELECT file_name, count(*) AS n FROM scan_files GROUP BY file_name)
SELECT COALESCE(l.file_name, d.file_name) AS file_name, COALESCE(l.n, 0) AS ledger_rows, COALESCE(d.n, 0) AS deliveries,
       CASE WHEN d.n IS NULL THEN 'ledger_only' WHEN l.n IS NULL THEN 'files_only' ELSE 'both' END AS state
FROM l FULL OUTER JOIN d ON l.file_name = d.file_name
