-- Rows of each remaining load after purging the first QID load.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
c AS (SELECT f.delivery_id, count(*) AS rows FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id GROUP BY f.delivery_id)
SELECT delivery_id AS load_id, rows FROM c WHERE delivery_id <> (SELECT delivery_id FROM lo WHERE o = 1)
