-- Failed checks of every raw finding, in check order.
WITH k AS (SELECT DISTINCT delivery_id FROM scan_files),
f AS (SELECT q.*, k.delivery_id IS NOT NULL AS known FROM qid_findings q LEFT JOIN k ON q.delivery_id = k.delivery_id),
c AS (SELECT delivery_id, line_no,
        NOT COALESCE(regexp_full_match(trim(ip), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                     AND list_bool_and(list_transform(string_split(trim(ip), '.'), lambda x: TRY_CAST(x AS INTEGER) <= 255)), false) AS bad_ip,
        CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END IS NULL OR (qid IS NULL OR trim(qid) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS bad_qid,
        NOT (severity IS NULL OR trim(severity) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND NOT COALESCE(CASE WHEN regexp_full_match(trim(severity), '[0-9]+') THEN TRY_CAST(trim(severity) AS INTEGER) END BETWEEN 1 AND 5, false) AS bad_severity,
        (NOT (firstdetected IS NULL OR trim(firstdetected) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND COALESCE(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')) IS NULL) OR (NOT (lastdetected IS NULL OR trim(lastdetected) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND COALESCE(try_strptime(trim(lastdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(lastdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(lastdetected), '%Y-%m-%d')) IS NULL) OR (NOT (datelastfixed IS NULL OR trim(datelastfixed) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AND COALESCE(try_strptime(trim(datelastfixed), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(datelastfixed), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(datelastfixed), '%Y-%m-%d')) IS NULL) AS bad_date,
        NOT known AS orphan
      FROM f)
SELECT delivery_id, line_no,
       list_filter([CASE WHEN bad_ip THEN 'bad_ip' END, CASE WHEN bad_qid THEN 'bad_qid' END,
                    CASE WHEN bad_severity THEN 'bad_severity' END, CASE WHEN bad_date THEN 'bad_date' END,
                    CASE WHEN orphan THEN 'orphan' END], lambda x: x IS NOT NULL) AS reasons,
       NOT (bad_ip OR bad_qid OR bad_severity OR bad_date OR orphan) AS valid
FROM c
