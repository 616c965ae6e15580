-- CVE identifiers of open findings and of each address's last delivery in the other dialect.
WITH so AS (SELECT *, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
s AS (SELECT k.* FROM k JOIN so USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
q AS (SELECT ip, unnest(string_split(cveid, ',')) AS c FROM s WHERE vulnstatus <> 'Fixed'),
l AS (SELECT trim(assetipaddress) AS ip, vulnerabilityreference FROM r7_findings JOIN so USING (delivery_id) WHERE so.dialect = 'r7' AND trim(assetipaddress) <> ''
      QUALIFY o = max(o) OVER (PARTITION BY trim(assetipaddress))),
r AS (SELECT ip, unnest(string_split(vulnerabilityreference, ',')) AS c FROM l),
u AS (SELECT ip, upper(trim(c)) AS cve, true AS q FROM q UNION ALL SELECT ip, upper(trim(c)), false FROM r)
SELECT ip, cve, bool_or(q) AS in_qid, bool_or(NOT q) AS in_r7 FROM u WHERE cve LIKE 'CVE-%' GROUP BY ip, cve
