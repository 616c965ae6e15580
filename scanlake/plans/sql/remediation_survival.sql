-- Kaplan-Meier estimate: the product is taken over all earlier days of each severity.
WITH so AS (SELECT *, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
s AS (SELECT k.* FROM k JOIN so USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
e AS (SELECT severity, vulnstatus = 'Fixed' AS done, coalesce(try_strptime(trim(firstdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(firstdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(firstdetected), '%Y-%m-%d')) AS a,
             CASE WHEN vulnstatus = 'Fixed' THEN coalesce(try_strptime(trim(datelastfixed), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(datelastfixed), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(datelastfixed), '%Y-%m-%d'))
                  ELSE coalesce(try_strptime(trim(lastdetected), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(lastdetected), '%Y-%m-%dT%H:%M:%SZ'), try_strptime(trim(lastdetected), '%Y-%m-%d')) END AS b FROM s),
l AS (SELECT severity, done, date_diff('second', a, b) // 86400 AS days FROM e WHERE b >= a),
f AS (SELECT severity, days, count(*) AS fixed FROM l WHERE done GROUP BY ALL),
r AS (SELECT f.severity, f.days, f.fixed, count(*) AS at_risk FROM f JOIN l ON l.severity IS NOT DISTINCT FROM f.severity AND l.days >= f.days GROUP BY ALL)
SELECT r.severity, r.days::INT AS days, r.at_risk, r.fixed, product(1 - p.fixed / p.at_risk) AS share_open
FROM r JOIN r p ON p.severity IS NOT DISTINCT FROM r.severity AND p.days <= r.days GROUP BY ALL
