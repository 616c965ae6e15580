-- Rows appended per QID load and the running raw total in load order.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
c AS (SELECT delivery_id, count(*) AS n FROM qid_findings GROUP BY delivery_id),
x AS (SELECT lo.delivery_id AS load_id, lo.o, COALESCE(c.n, 0) AS rows_appended FROM lo LEFT JOIN c ON lo.delivery_id = c.delivery_id)
SELECT load_id, rows_appended, CAST(sum(rows_appended) OVER (ORDER BY o) AS BIGINT) AS raw_total FROM x
