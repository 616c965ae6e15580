-- Texts are cut at each "upgrade "; the first piece that names a product and a version counts.
WITH so AS (SELECT *, row_number() OVER (ORDER BY scan_date NULLS FIRST, arrived_at, delivery_id) AS o FROM scan_files),
k AS (SELECT trim(f.ip) AS ip, CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END AS qid, COALESCE(trim(f.port), '') AS port, COALESCE(f.protocol, '') AS protocol,
             CASE WHEN trim(f.severity) IN ('1', '2', '3', '4', '5') THEN trim(f.severity)::INT END AS severity, f.* EXCLUDE (ip, qid, port, protocol, severity) FROM qid_findings f
      WHERE trim(f.ip) <> '' AND CASE WHEN regexp_full_match(trim(f.qid), '[0-9]+') THEN TRY_CAST(trim(f.qid) AS BIGINT) END IS NOT NULL),
s AS (SELECT k.* FROM k JOIN so USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ip, qid, port, protocol ORDER BY o DESC, line_no DESC) = 1),
l AS (SELECT trim(assetipaddress) AS ip, delivery_id, line_no, o, vulnerabilitysolution AS solution FROM r7_findings JOIN so USING (delivery_id)
      WHERE so.dialect = 'r7' AND trim(assetipaddress) <> '' QUALIFY o = max(o) OVER (PARTITION BY trim(assetipaddress))),
u AS (SELECT ip, solution, 1 AS q, 0 AS r FROM s WHERE vulnstatus IS DISTINCT FROM 'Fixed'
      UNION ALL SELECT ip, any_value(solution), 0, 1 FROM l GROUP BY ip, delivery_id, line_no),
p AS (SELECT *, list_filter(string_split(lower(solution), 'upgrade ')[2:], lambda x: regexp_matches(x, '^.*?[^ ].*? to version [0-9]+(\.[0-9]+)* or later', 's'))[1] AS x FROM u),
m AS (SELECT ip, q, r, trim(regexp_extract(x, '^(.*?[^ ].*?) to version ([0-9]+(?:\.[0-9]+)*) or later', 1, 's')) AS product,
             regexp_extract(x, '^(.*?[^ ].*?) to version ([0-9]+(?:\.[0-9]+)*) or later', 2, 's') AS version FROM p),
n AS (SELECT *, CASE WHEN version <> '' THEN list_transform(string_split(regexp_replace(version, '(\.0+)+$', ''), '.'), lambda x: x::HUGEINT) END AS numbers FROM m)
SELECT ip, product, version, sum(q) OVER w AS qid_findings, sum(r) OVER w AS r7_findings
FROM (SELECT ip, nullif(product, '') AS product, nullif(version, '') AS version, numbers, q, r FROM n) WINDOW w AS (PARTITION BY ip, product)
QUALIFY row_number() OVER (PARTITION BY ip, product ORDER BY numbers DESC, length(version), version) = 1
