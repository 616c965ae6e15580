-- Rows ingested per delivery and its rank in arrival order.
WITH c AS (SELECT delivery_id, 'qid' AS dialect, count(*) AS n FROM qid_findings GROUP BY delivery_id
           UNION ALL SELECT delivery_id, 'r7', count(*) FROM r7_findings GROUP BY delivery_id)
SELECT s.delivery_id, s.dialect, COALESCE(c.n, 0) AS rows,
       row_number() OVER (ORDER BY s.arrived_at, s.delivery_id) AS load_order
FROM scan_files s LEFT JOIN c ON c.delivery_id = s.delivery_id AND c.dialect = s.dialect
