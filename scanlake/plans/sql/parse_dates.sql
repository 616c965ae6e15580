-- Present and parsed date cells per delivery and column, with their range.
WITH c AS (SELECT delivery_id, 'firstdetected' AS column_name, firstdetected AS v FROM qid_findings
UNION ALL SELECT delivery_id, 'lastdetected' AS column_name, lastdetected AS v FROM qid_findings
UNION ALL SELECT delivery_id, 'datelastfixed' AS column_name, datelastfixed AS v FROM qid_findings)
SELECT delivery_id, column_name, count(*) FILTER (WHERE NOT (v IS NULL OR trim(v) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))) AS present,
       count(COALESCE(try_strptime(trim(v), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(v), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(v), '%Y-%m-%d'))) AS parsed, min(COALESCE(try_strptime(trim(v), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(v), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(v), '%Y-%m-%d'))) AS earliest, max(COALESCE(try_strptime(trim(v), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(v), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(v), '%Y-%m-%d'))) AS latest
FROM c GROUP BY delivery_id, column_name
