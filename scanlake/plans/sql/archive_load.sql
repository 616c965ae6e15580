-- Rows archived per QID load with rows and the running archive total.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
c AS (SELECT delivery_id, count(*) AS n FROM qid_findings GROUP BY delivery_id),
x AS (SELECT lo.delivery_id AS load_id, lo.o, c.n AS archived_rows FROM lo JOIN c ON lo.delivery_id = c.delivery_id)
SELECT load_id, archived_rows, CAST(sum(archived_rows) OVER (ORDER BY o) AS BIGINT) AS archive_total FROM x
