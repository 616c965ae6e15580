-- Each delivery against the median of the five before it in its folder.
WITH c AS (SELECT 'qid' AS dialect, delivery_id, count(DISTINCT line_no) AS findings FROM qid_findings GROUP BY ALL
           UNION ALL SELECT 'r7', delivery_id, count(DISTINCT line_no) FROM r7_findings GROUP BY ALL),
d AS (SELECT delivery_id, dialect, folder, coalesce(findings, 0) AS findings, row_number() OVER (PARTITION BY dialect, folder ORDER BY arrived_at, delivery_id) AS i
      FROM (SELECT DISTINCT * FROM scan_files) LEFT JOIN c USING (delivery_id, dialect) WHERE dialect IN ('qid', 'r7')),
m AS (SELECT a.delivery_id, median(b.findings)::DOUBLE AS usual FROM d a JOIN d b ON a.dialect = b.dialect AND a.folder IS NOT DISTINCT FROM b.folder AND b.i BETWEEN a.i - 5 AND a.i - 1 GROUP BY ALL)
SELECT delivery_id, findings, usual AS usual_findings, coalesce(findings < 0.5 * usual, false) AS suspect FROM d LEFT JOIN m USING (delivery_id)
