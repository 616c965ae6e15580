-- Row ids that landed more than once.
SELECT delivery_id, line_no, count(*) AS copies FROM qid_findings GROUP BY delivery_id, line_no HAVING count(*) > 1
