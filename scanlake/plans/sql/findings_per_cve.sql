-- Findings, hosts and vulnerability ids per CVE identifier.
WITH d AS (SELECT DISTINCT * FROM qid_findings),
x AS (SELECT row_number() OVER () AS rid, * FROM d),
c AS (SELECT DISTINCT rid, upper(trim(u.cve)) AS cve, ip, qid
      FROM x, unnest(string_split(COALESCE(cveid, ''), ',')) AS u(cve))
SELECT cve, count(*) AS findings, count(DISTINCT CASE WHEN trim(ip) <> '' THEN trim(ip) END) AS hosts, count(DISTINCT CASE WHEN regexp_full_match(trim(qid), '[0-9]+') THEN TRY_CAST(trim(qid) AS BIGINT) END) AS qids
FROM c WHERE cve <> '' GROUP BY cve
