-- Unique addresses per delivery ranked by their first line.
WITH f AS (SELECT delivery_id, ip, min(line_no) AS first_line FROM qid_findings GROUP BY delivery_id, ip)
SELECT delivery_id, ip, first_line,
       CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY first_line) AS INTEGER) AS position
FROM f
