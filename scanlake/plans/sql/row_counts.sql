-- Rows per delivery plus the table total.
SELECT delivery_id, count(*) AS rows FROM qid_findings GROUP BY delivery_id
UNION ALL
SELECT NULL AS delivery_id, count(*) AS rows FROM qid_findings
