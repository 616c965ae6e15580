-- Days from first detection to fix, per severity.
WITH d AS (SELECT DISTINCT * FROM qid_findings),
p AS (SELECT CASE WHEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END END AS severity, COALESCE(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')) AS f, COALESCE(try_strptime(trim(datelastfixed), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(datelastfixed), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(datelastfixed), '%Y-%m-%d')) AS x
      FROM d WHERE vulnstatus = 'Fixed')
SELECT severity, count(*) AS fixed_findings, avg(epoch(x) - epoch(f)) / 86400 AS mean_days,
       max(epoch(x) - epoch(f)) / 86400 AS max_days
FROM p WHERE f IS NOT NULL AND x IS NOT NULL AND x >= f GROUP BY severity
