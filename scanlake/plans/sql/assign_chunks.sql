-- Pieces of 10000 rows per delivery in line order.
WITH r AS (SELECT delivery_id, line_no, row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1 AS i FROM qid_findings)
SELECT delivery_id, CAST(floor(i / 10000) + 1 AS INTEGER) AS piece, count(*) AS rows, min(line_no) AS first_line,
       max(line_no) AS last_line FROM r GROUP BY delivery_id, floor(i / 10000)
