-- Findings, hosts and vulnerabilities per delivery and severity.
WITH d AS (SELECT DISTINCT * FROM qid_findings),
s AS (SELECT delivery_id, CASE WHEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END END AS severity, CASE WHEN trim(ip) <> '' THEN trim(ip) END AS h, CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END AS q FROM d)
SELECT delivery_id, severity, count(*) AS findings, count(DISTINCT h) AS hosts, count(DISTINCT q) AS vulns
FROM s GROUP BY delivery_id, severity
