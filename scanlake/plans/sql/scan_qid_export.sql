-- Typed QID findings.
SELECT delivery_id, line_no, CASE WHEN (ip IS NULL OR trim(ip) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN '' ELSE trim(ip) END AS ip,
       CASE WHEN NOT (dns IS NULL OR trim(dns) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN dns END AS dns, CASE WHEN NOT (os IS NULL OR trim(os) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN os END AS os,
       CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END AS qid, CASE WHEN NOT (title IS NULL OR trim(title) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN title END AS title,
       CASE WHEN NOT (vulnstatus IS NULL OR trim(vulnstatus) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN vulnstatus END AS vulnstatus,
       CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END AS severity, CASE WHEN regexp_full_match(trim(port), '[0-9]+') THEN TRY_CAST(trim(port) AS INTEGER) END AS port, CASE WHEN regexp_full_match(trim(timesdetected), '[0-9]+') THEN TRY_CAST(trim(timesdetected) AS INTEGER) END AS timesdetected,
       COALESCE(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')) AS firstdetected, COALESCE(try_strptime(trim(lastdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(lastdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(lastdetected), '%Y-%m-%d')) AS lastdetected, COALESCE(try_strptime(trim(datelastfixed), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(datelastfixed), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(datelastfixed), '%Y-%m-%d')) AS datelastfixed
FROM qid_findings
