-- Manifest of the first QID delivery's pieces of 10000 rows.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
r AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS i FROM qid_findings WHERE delivery_id = (SELECT delivery_id FROM lo WHERE o = 1))
SELECT CAST(floor(i / 10000) + 1 AS INTEGER) AS piece, 'output_' || CAST(CAST(floor(i / 10000) + 1 AS INTEGER) AS VARCHAR) || '.csv' AS file_name,
       count(*) AS rows FROM r GROUP BY floor(i / 10000)
