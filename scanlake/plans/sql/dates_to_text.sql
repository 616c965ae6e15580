-- Last-detected dates as text, date only when a delivery's values are all at midnight.
WITH p AS (SELECT delivery_id, line_no, COALESCE(try_strptime(trim(lastdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(lastdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(lastdetected), '%Y-%m-%d')) AS t FROM qid_findings),
m AS (SELECT delivery_id, bool_and(t = date_trunc('day', t)) AS day_only FROM p WHERE t IS NOT NULL GROUP BY delivery_id)
SELECT p.delivery_id, p.line_no,
       CASE WHEN t IS NULL THEN 'NaT' WHEN m.day_only THEN strftime(t, '%Y-%m-%d')
            ELSE strftime(t, '%Y-%m-%d %H:%M:%S') END AS lastdetected_text
FROM p LEFT JOIN m ON p.delivery_id = m.delivery_id
