-- CVEs and titles of each id as sets, compared pair by pair.
WITH q AS (SELECT TRY_CAST(trim(qid) AS BIGINT) AS qid, string_agg(DISTINCT cveid, ',') AS c, list(DISTINCT lower(trim(title))) FILTER (trim(title) <> '') AS t
           FROM qid_findings WHERE regexp_full_match(trim(qid), '[0-9]+') GROUP BY 1 HAVING qid IS NOT NULL),
r AS (SELECT trim(rapidid) AS rapidid, string_agg(DISTINCT vulnerabilityreference, ',') AS c, list(DISTINCT lower(trim(vulnerabilitytitle))) FILTER (trim(vulnerabilitytitle) <> '') AS t
      FROM r7_findings WHERE trim(rapidid) NOT IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') GROUP BY 1),
qs AS (SELECT qid, coalesce(list_distinct(list_filter(list_transform(string_split(c, ','), lambda x: upper(trim(x))), lambda x: x LIKE 'CVE-%')), []) AS c, coalesce(t, []) AS t FROM q),
rs AS (SELECT rapidid, coalesce(list_distinct(list_filter(list_transform(string_split(c, ','), lambda x: upper(trim(x))), lambda x: x LIKE 'CVE-%')), []) AS c, coalesce(t, []) AS t FROM r),
p AS (SELECT qid, rapidid, len(list_intersect(qs.c, rs.c)) AS shared_cves, len(list_distinct(qs.c || rs.c)) AS either, list_has_any(qs.t, rs.t) AS same_title
      FROM qs, rs WHERE list_has_any(qs.c, rs.c) OR list_has_any(qs.t, rs.t)),
z AS (SELECT *, CASE WHEN either > 0 THEN shared_cves / either ELSE 0 END AS cve_similarity FROM p)
SELECT qid, rapidid, shared_cves, cve_similarity, same_title, row_number() OVER (PARTITION BY rapidid ORDER BY cve_similarity DESC, same_title DESC, qid) = 1 AS best FROM z
