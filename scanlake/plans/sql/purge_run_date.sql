-- Previous-snapshot rows left per delivery after purging the first load's scan date.
WITH lo AS (SELECT delivery_id, scan_date, arrived_at, folder, row_number() OVER (ORDER BY arrived_at, delivery_id) AS o FROM scan_files WHERE dialect = 'qid'),
p AS (SELECT f.delivery_id, lo.scan_date AS rd FROM qid_findings f JOIN lo ON f.delivery_id = lo.delivery_id),
x AS (SELECT scan_date AS d FROM lo WHERE o = 1)
SELECT delivery_id, count(*) AS rows FROM p
WHERE rd IS NULL OR (SELECT d FROM x) IS NULL OR rd <> (SELECT d FROM x) GROUP BY delivery_id
