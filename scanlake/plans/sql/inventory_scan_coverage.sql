-- Inventory hosts and the scan rows naming them by short host name.
WITH ih AS (SELECT DISTINCT lower(trim(hostname)) AS hostname, lower(trim(env)) AS env
            FROM inventory WHERE hostname IS NOT NULL AND trim(hostname) <> ''),
hs AS (SELECT hostname, list_sort(list(DISTINCT env)) AS envs FROM ih GROUP BY hostname),
sc AS (SELECT lower(trim(split_part(dns, '.', 1))) AS n, count(*) AS c FROM qid_findings WHERE dns IS NOT NULL GROUP BY 1)
SELECT hs.hostname, hs.envs, sc.c IS NOT NULL AS scanned, COALESCE(sc.c, 0) AS findings
FROM hs LEFT JOIN sc ON sc.n = hs.hostname
